"""Card payment analytics on Spark, with batch and speed layers that share one record format."""

__version__ = "0.1.0"
