"""End-to-end jobs.  Each public job is a function of (spark, data_dir)
that reads the input tables from ``data_dir`` and returns a DataFrame."""
