"""Nearest-neighbor search between two large DataFrames without a cross join."""
