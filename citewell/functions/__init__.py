"""Builders for scalar Spark SQL expression strings, for use in ``selectExpr``, ``where`` and ``spark.sql``.

The expressions use only built-in functions, so they run entirely in the JVM.
"""
