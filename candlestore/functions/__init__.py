"""Scalar functions that build Spark SQL expression strings.

Each function takes column names or other SQL expressions and returns an expression for `selectExpr`,
`where` or `F.expr`. All expressions run in generated JVM code and are independent of the session
time zone and ANSI mode.
"""
