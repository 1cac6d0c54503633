"""Column expressions shared by the operators.

Each function takes and returns ``pyspark.sql.Column`` objects built from
Spark's built-in functions only, so every feature stays inside whole-stage
code generation and Catalyst can prune and push down around it.
"""
