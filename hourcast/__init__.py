"""hourcast: hourly electricity-price forecasting and bidding analytics on Spark.

The package turns landed market feeds (day-ahead prices, system marginal
prices, consumption, generation, weather) into clean hourly series, feature
matrices, boosted-tree forecasts, a versioned prediction history, risk-rated
bidding signals, settlement backtests and monitoring tables.  Every operator
takes a DataFrame and returns a DataFrame and computes per key (series,
region), so the same code runs for one market or millions of series.

Layout:
    functions/  column expressions shared by operators (time, nulls, windows)
    sources/    table readers, payload flattening, load windows, sinks
    operators/  keyed DataFrame -> DataFrame building blocks
    plans/      named jobs over the stored tables, one function per job
    streaming/  Structured Streaming jobs that keep tables current
"""

__version__ = "0.1.0"
