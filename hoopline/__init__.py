"""Basketball data loading, form features and game prediction on Apache Spark."""

__version__ = "0.1.0"
