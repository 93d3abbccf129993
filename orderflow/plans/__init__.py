"""Every job, report, model and stream, exposed as a function that takes ``(spark, data_dir)`` and returns its result.

``data_dir`` contains the input tables as ``<name>.parquet`` (see ``sources.dataset``) and is never modified.
Plans that write data use an isolated warehouse in the scratch space, so they are safe to run on an
export of production data. Each module's ``*_sql`` counterpart has the equivalent DuckDB queries.
"""
