"""Jobs of (spark, data_dir): batch reports, streams and single-operator jobs."""
