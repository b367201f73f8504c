"""Text corpus preparation for language-model training: cleaning, deduplication, mixing, tokenization and sharding.

The package uses the library's staging helpers, and nothing else in the library depends on it.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so Python UDFs are serialized with their tasks and executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
