"""Jobs and queries, organized by subject area.

Modules have up to three layers: DataFrame-to-DataFrame transformations, ``store_*`` and ``run_*``
jobs that write to a warehouse, and queries that take ``(spark, data_dir)``. A query runs its job
over an entire data directory, using a scratch warehouse if needed, and returns the result.
"""
