"""barlytics: market time-series analytics as Spark DataFrame jobs.

From raw daily bar deliveries, trade prints and model signals for a panel of
symbols, the library builds clean tables, technical indicators and forward
labels, evaluates direction classifiers, backtests a long-only rule over a grid
of strategies and forecasts the next seven bars. Every job is a function of a
SparkSession and the folder holding the raw Parquet tables and returns a lazy
DataFrame.
"""

__version__ = "0.1.0"
