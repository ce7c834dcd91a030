"""Brute-force detection, anomaly scoring and reporting over authentication logs, on Spark."""

import sys

from pyspark import cloudpickle

# Pickle the Python helpers used in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
