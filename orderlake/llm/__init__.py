"""Operators that turn a web corpus into training data for language models."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only its dependencies installed, not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
