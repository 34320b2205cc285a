"""A retail lakehouse on Spark: from raw shop documents to a star schema, reports and models."""

__version__ = "0.1.0"
