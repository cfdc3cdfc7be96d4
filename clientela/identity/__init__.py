"""Customer identity resolution and canonicalization of categorical values."""
