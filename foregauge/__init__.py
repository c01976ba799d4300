"""Forecast verification on Apache Spark.

Hourly weather forecasts are collected, cleaned and stored with full version history. Each
version is then scored against the actual value that the service reported at the target hour.
"""

__version__ = "0.1.0"
