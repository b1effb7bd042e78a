"""Predefined queries over a folder of input tables. Each takes ``(spark, data_dir)``.

Queries that write data use a new shared scratch folder, which lasts for the lifetime of the
application. To persist a mart, run the job from ``paytally.plans`` with your own output location.

The ``sql`` folder has DuckDB equivalents of most queries; the tests compare their results.
"""
