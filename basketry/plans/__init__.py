"""Runnable jobs over a folder of raw tables: each takes (spark, data_dir) and returns a DataFrame."""
