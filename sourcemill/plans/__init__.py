"""Whole jobs over a table folder: each takes (spark, base_dir) and returns a DataFrame."""
