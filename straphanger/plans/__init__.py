"""Batch jobs that chain operators and models and write the results to the given output paths."""
