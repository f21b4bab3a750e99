"""Transforms: pure functions from DataFrames to a DataFrame."""
