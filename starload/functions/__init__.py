"""Column expressions and generated dimensions."""
