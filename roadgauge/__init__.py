"""Prepare, impute, aggregate and predict hourly road-sensor readings with Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the NumPy helpers used in tasks are serialized with the closure, and executors
# do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
