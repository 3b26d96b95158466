"""Load, validate and analyse a workplace well-being survey on Apache Spark."""

import sys

from pyspark import cloudpickle

# Serialize the helpers that run in Python workers by value, so executors need only
# PySpark's own dependencies and do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
