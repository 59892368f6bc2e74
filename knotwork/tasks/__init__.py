"""Small NumPy kernels that run inside Spark tasks, each on a bounded amount of data.

They import nothing from the rest of the library and are pickled by value with the calling task, so
executors need NumPy and PyArrow but do not need the library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
