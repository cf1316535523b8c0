"""Milepost: a bronze, silver and gold warehouse of highway accidents on Apache Spark."""

__version__ = "0.1.0"
