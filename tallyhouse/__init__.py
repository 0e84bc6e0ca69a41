"""Analytics jobs for everyday business data, built on PySpark."""

import sys

from pyspark import cloudpickle

# Pickle the few helpers that run inside tasks by value, so executors don't need this package
# installed. These helpers must reference functions directly: referencing a module would serialize
# the entire module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
