"""NumPy kernels that run inside tasks, on blocks that Spark has partitioned and shuffled.

This package is pickled by value and shipped with the tasks, so the library does not need to be
installed on executors. It must therefore not import from the rest of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
