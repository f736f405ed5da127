"""quarry: ELT models, loaders, change feeds and data-quality checks on Spark.

The package is organised by what the code does:

- ``functions``: column expressions (trip durations, ages, lake month parsing, JSON helpers).
- ``sources``: readers for tables, message topics, object listings and CSV text.
- ``operators``: reusable DataFrame operators (data tests, keyed merges, latest-per-key).
- ``plans``: the models themselves, as DataFrame -> DataFrame transforms with no I/O.
- ``sinks``: table, view, partition and topic writers.
- ``streaming``: Structured Streaming runs of the same plans.
- ``jobs``: runnable jobs; each takes ``(spark, data_dir)`` plus parameters, reads the raw
  tables under ``data_dir``, writes its tables into a workspace and returns its result.
"""

__version__ = "0.1.0"
