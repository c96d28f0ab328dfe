"""Spark SQL expression builders.

They take and return SQL strings for `selectExpr`, `where` and `expr`. On a 150-column panel,
composing `Column` objects one JVM call at a time is slower than parsing the same expressions.
"""
