"""Demand planning on Spark: from raw order lines to forecasts, stock policies and monitors."""

__version__ = "0.1.0"
