"""Models of shopping profiles, fitted from aggregates and applied as column expressions."""
