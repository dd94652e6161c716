"""Column expressions shared by the operators, built only from Spark built-in functions."""
