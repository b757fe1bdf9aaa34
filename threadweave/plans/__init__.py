"""Runnable jobs: each takes ``(spark, root)`` where ``root`` is the folder
holding the stored tables (``comments.parquet``, ``submissions.parquet``, ...)
and returns the job's result as a DataFrame. Jobs that write tables write
into a fresh folder under the session's shared checkpoint folder."""
