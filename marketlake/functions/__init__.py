"""Scalar and aggregate functions.

Each takes and returns Spark SQL expression strings, for use in `selectExpr`, `where` or `F.expr`.
A string is sent to the JVM in one call, whereas a `Column` expression tree needs several calls per node.
"""
