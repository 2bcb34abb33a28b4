"""Column expressions shared by the operators (tokens, row checks)."""
