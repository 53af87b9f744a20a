"""Spark ML models: the standing classifier (model A) and the duration regressor (model B)."""
