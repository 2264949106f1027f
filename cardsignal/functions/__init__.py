"""Helpers for building column expressions.

Every function takes and returns Spark SQL strings, for use with ``selectExpr`` or ``expr``. The
feature matrix has hundreds of columns, and a SQL string needs one JVM call per column, whereas
``Column`` arithmetic needs several per operator. Results are independent of the session's time
zone and ANSI mode.
"""
