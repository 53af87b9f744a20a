"""Straphanger: Spark pipelines that predict whether bus riders will stand, and for how long."""

__version__ = "0.1.0"
