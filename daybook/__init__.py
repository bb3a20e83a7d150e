"""Daily extracts, a Parquet warehouse and analytics for a shop app, on PySpark."""

__version__ = "0.2.0"
