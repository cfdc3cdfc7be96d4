"""Business reports on consolidated customer data, and low-cost sketch-based estimates."""
