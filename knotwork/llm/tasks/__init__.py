"""NumPy routines that run inside Spark tasks on size-bounded batches.

These modules import nothing from the rest of the library and are pickled by value with the tasks that
call them, so the library does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
