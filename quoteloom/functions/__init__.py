"""Column expressions for numbers, times, JSON and scaling."""
