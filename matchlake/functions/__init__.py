"""Row-level expression builders that use only Spark's built-in functions.

They take and return SQL expression strings. Strings can be nested inside ``transform`` and
``filter`` lambdas, and even an expression with hundreds of nodes needs only one JVM call.
"""
