"""Batch jobs over the input tables: the chain end to end, staging, checks
and the replay of the gold stream. Each ``*_job(spark, tables_dir)`` reads the
Parquet input tables under ``tables_dir`` (``<name>.parquet``) and returns a
DataFrame; jobs that write tables or files do so under a fresh work folder of
the session's shared checkpoint root."""
