"""Load, refine and maintain collections of JSON notices with Apache Spark."""

__version__ = "0.1.0"
