"""Queries and jobs over the input tables; every public query takes ``(spark, tables_dir)``."""
