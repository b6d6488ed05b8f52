"""Batch analytics and machine learning on tall Spark DataFrames."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the few functions that run inside tasks by value, so executors
# need NumPy and PyArrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
