"""Column expressions for parsing and transforming train run data."""
