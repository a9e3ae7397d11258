"""Daily sales analysis and six-week demand forecasting for store chains, on Apache Spark."""

__version__ = "0.1.0"
