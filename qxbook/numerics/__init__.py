"""Small NumPy solvers that run inside Spark tasks on pre-aggregated data.

They are pickled by value, so executors need NumPy and pandas but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
