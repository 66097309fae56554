"""Comment analytics on Spark: from a message log to scored comments, a star schema and reports."""

__version__ = "0.1.0"
