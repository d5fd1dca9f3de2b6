"""Column-expression helpers built only from Spark's native functions."""
