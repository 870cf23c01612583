"""Column expressions for time, money, JSON and statistics."""
