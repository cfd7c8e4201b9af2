"""Row-level expressions, written as Spark SQL strings.

Strings are used instead of ``Column`` objects because the projections here are wide: Spark parses a
whole ``selectExpr`` at once, whereas every ``Column`` operation is a separate call into the JVM.
"""
