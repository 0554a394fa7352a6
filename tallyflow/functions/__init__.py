"""Column expressions shared by the operators. Everything here is a built-in Spark expression."""
