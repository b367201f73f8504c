"""NumPy kernels that run within a single Spark task, on a bounded partition of the grid."""

import sys

from pyspark import cloudpickle

# Pickle these functions by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
