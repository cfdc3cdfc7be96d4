"""Column expressions for cleaning and parsing values, using only Spark built-ins."""
