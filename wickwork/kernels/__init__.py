"""Small NumPy routines that run inside tasks, on rows that Spark has partitioned and sorted.

They import only NumPy and Arrow and are pickled by value, so executors do not need this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
