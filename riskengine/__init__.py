"""Financial crime monitoring on Spark, from raw source files to ranked investigation cases."""

__version__ = "0.2.0"
