"""Column expressions shared by all analyses."""
