"""Job-posting collection, merging and market analytics on Apache Spark."""

__version__ = "0.1.0"
