"""End-to-end jobs.  Each public job takes ``(spark, data_dir)`` and returns a DataFrame."""
