"""Ensemble forecasts of tropical-cyclone wind risk on Apache Spark."""

__version__ = "0.1.0"
