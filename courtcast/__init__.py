"""Spark jobs for tournament win probabilities, team features and ratings."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle NumPy kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
