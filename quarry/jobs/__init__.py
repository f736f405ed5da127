"""Runnable jobs. Each takes ``(spark, data_dir)`` and optional parameters.

``data_dir`` holds the raw tables as ``<name>.parquet``. A job writes its tables into a
:class:`~quarry.session.Workspace` (a new folder per run unless one is passed) and returns
its result as a DataFrame.
"""
