"""Sales reporting and analytics for a multi-country retail chain, on Apache Spark."""

__version__ = "0.1.0"
