"""Column expressions shared by the analyses. All are built-in Spark functions."""
