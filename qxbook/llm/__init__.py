"""Operators that turn crawled pages, documents and chat logs into training data.

Nothing else in the library imports this package. Each operator selects only the columns it needs,
so extra input columns never collide with its internal ones.

Task code is pickled by value: executors need the third-party dependencies installed, but not this
package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
