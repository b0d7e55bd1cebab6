"""Whole jobs over a folder of input tables. Each query function takes (spark, data_dir) and returns a DataFrame."""
