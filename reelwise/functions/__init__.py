"""Column expressions, and array utilities that run on executors."""
