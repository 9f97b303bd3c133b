"""Whole jobs.  Each public job takes ``(spark, data_dir)`` where ``data_dir``
holds the journal tables (``<table>.parquet``) and returns a DataFrame."""
