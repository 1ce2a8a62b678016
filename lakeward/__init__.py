"""Lakeward turns raw uploads into validated, protected, analysis-ready tables on Spark."""

__version__ = "0.1.0"
