"""Load, clean, profile and model flight records on Spark, to predict arrival delay at take-off."""

__version__ = "0.1.0"
