"""Python kernels that the text operators run inside Spark tasks, on bounded blocks of rows.

These modules are pickled by value with each task, so executors do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
