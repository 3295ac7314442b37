"""Analyses of the curated trip table. Each takes DataFrames and returns a DataFrame."""
