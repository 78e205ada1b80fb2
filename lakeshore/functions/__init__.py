"""Column expressions and hooks for user-written code."""
