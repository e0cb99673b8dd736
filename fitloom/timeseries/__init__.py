"""Distributed time series analysis and forecasting for long-format panel data.

A panel has at most one row per series and period. `get_latest_per_key` and `aggregate_series`
reduce a raw feed to that grain using map-side aggregation. The size of a series is then bounded by
its date range, so windows and per-series fits stay small regardless of the number of series or
duplicate input rows.
"""
