"""Column expressions: distances and ranking helpers."""
