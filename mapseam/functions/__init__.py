"""Row-level helper functions.

Apart from the Arrow kernels, these helpers take and return Spark SQL expression
strings. They compose in ``selectExpr``, ``where`` and ``F.expr``, and run in the JVM.
"""
