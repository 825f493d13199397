"""Column functions. Each takes column names or SQL expressions as strings and returns a `Column`."""
