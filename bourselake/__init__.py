"""Spark jobs that turn raw stock-exchange feeds into a typed warehouse and analyse it."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle this package by value so that functions run in Python workers are serialized with their
# tasks and the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
