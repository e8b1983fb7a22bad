"""String algorithms that run inside Spark tasks, on size-limited slices of each input batch.

This package is pickled by value and shipped with the tasks, so executors do not need the library installed.
The only other part of the library it may import is ``playlytics.kernels``, which is shipped the same way.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
