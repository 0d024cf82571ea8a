"""trendline: monthly usage time series analytics on Spark.

The package turns crawled chart pages and history exports of monthly player
counts per game into a cleaned monthly panel, dimension and fact tables,
summary views, lag and seasonal features, diagnostics, per-series linear
forecasts and sliding-window backtests. Every step is a lazy
``DataFrame -> DataFrame`` function that runs for all series at once.

Layout:

* ``sources``   explicit table schemas, readers and writers, HTML page parsing
* ``functions`` column expressions (month labels, cell text, numbers)
* ``operators`` DataFrame operators grouped by topic
* ``plans``     named jobs taking ``(spark, data_dir)`` and returning DataFrames
* ``streaming`` Structured Streaming versions of the ingest and harvest jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
