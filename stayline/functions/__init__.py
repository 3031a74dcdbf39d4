"""Column expressions for timestamps and statistics."""
