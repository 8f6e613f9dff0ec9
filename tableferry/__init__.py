"""Move tables between storage locations with Spark and verify that the copies are complete."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle UDFs and other task functions by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
