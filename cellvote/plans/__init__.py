"""Jobs over the stored tables. Each takes (spark, base_dir) and returns a DataFrame."""
