"""Typed table readers and versioned table writers."""
