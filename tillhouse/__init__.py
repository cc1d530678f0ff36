"""Tillhouse: a retail sales warehouse on Spark, from raw order exports to a star schema and its reports."""

__version__ = "0.1.0"
