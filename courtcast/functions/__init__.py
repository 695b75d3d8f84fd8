"""Row-level SQL expression builders. Each takes column names or SQL expressions and returns a SQL expression."""
