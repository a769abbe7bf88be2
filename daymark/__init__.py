"""Point-in-time features and response models for daily event logs, built on PySpark."""

__version__ = "0.1.0"
