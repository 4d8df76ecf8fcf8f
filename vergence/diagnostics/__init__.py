"""Monthly time series diagnostics: correlations, anomalies, forecasts and root cause analysis.

Facts are aggregated to one row per market or salon and month in a single shuffle. Statistics are
then computed per series using grouped aggregations and window functions.
"""
