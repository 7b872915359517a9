"""Customer risk scoring from raw payment data, built on Apache Spark."""

__version__ = "0.1.0"
