"""Column expressions for value-level rules, implemented with Spark built-in functions only."""
