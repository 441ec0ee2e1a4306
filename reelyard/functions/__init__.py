"""Column expressions. Each function takes column names or SQL expression strings and returns a Column."""
