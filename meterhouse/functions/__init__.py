"""Scalar SQL macros: each takes Spark SQL expression strings and returns an expression string.

Use them in `selectExpr`, `where`, `expr` or plain SQL. They expand to built-in functions only, and
none depends on the session's time zone.
"""
