"""Dimensional and fact modelling on Spark: cumulative tables, history, graphs and facts."""

__version__ = "0.1.0"
