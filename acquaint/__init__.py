"""Explore and analyze a business's tables with Spark.

Every report and job is a function ``(spark, data_dir, ...)`` that returns a ``DataFrame``.
Run ``python -m acquaint list`` to list them all.
"""
