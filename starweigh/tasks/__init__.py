"""Executor-side Python helpers that process Arrow batches.

These modules import nothing else from the package and are pickled by value with the tasks that
use them, so executors need NumPy and PyArrow but do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
