"""Column expressions shared by every catalogue job.

Each function takes and returns ``pyspark.sql.Column`` objects built only from built-in Spark SQL
functions, so they run inside whole-stage code generation and never call back into Python.
"""
