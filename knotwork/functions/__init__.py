"""Spark SQL expressions shared by multiple operators.

Expressions are plain SQL strings for use with ``selectExpr`` or ``functions.expr``. Each one is sent
to the JVM in a single call, which matters in loops that build a new query plan on every iteration.
"""
