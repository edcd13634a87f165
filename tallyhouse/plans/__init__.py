"""Report queries. Each function takes DataFrames and returns one, without modifying any table."""
