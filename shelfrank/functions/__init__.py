"""Column expressions, and the NumPy helpers that run inside tasks."""
