"""Column expressions and reusable relational building blocks."""
