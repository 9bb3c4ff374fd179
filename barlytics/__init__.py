"""Daily price bars on Spark: ingestion, validation, indicators, audited tables and reports."""

__version__ = "0.1.0"
