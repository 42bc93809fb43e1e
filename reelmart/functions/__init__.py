"""Column expressions shared by the dimensions and reports."""
