"""Builders for Spark SQL expression strings.

Each function takes column names or SQL expressions and returns an expression, so calls can be nested and used in
`selectExpr`, `where` and `spark.sql`. All expressions are evaluated in the JVM.
"""
