"""Operators that turn a raw text corpus into training data. No other subpackage depends on them."""

from pyspark import cloudpickle

import straphanger

# Pickle this package by value so executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(straphanger)
