"""Scalar and aggregate expressions for exchange data.

Every function takes and returns Spark SQL expression strings, for use with `selectExpr`, `where` or
`pyspark.sql.functions.expr`. They use only Spark built-ins, so they run entirely in the JVM.
"""
