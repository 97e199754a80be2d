"""Station availability and territory analytics for docked bike-share networks, on PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few helpers that run in Python workers by value, so executors do not need this package
# installed. These helpers must avoid `type` statements, which can only be pickled by reference.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
