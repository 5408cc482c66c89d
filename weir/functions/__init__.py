"""Column expressions and user-defined function wrappers."""
