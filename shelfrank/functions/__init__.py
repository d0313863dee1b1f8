"""Builders for row-level Spark SQL expressions.

Every function takes and returns SQL expression strings, so the result can be used in ``selectExpr``,
``where``, ``functions.expr`` or a view definition. All expressions use built-in functions that
run in the JVM and give the same results with ANSI mode on or off.
"""
