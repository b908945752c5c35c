"""Operators that prepare text corpora for language-model training.

Their Python functions travel to the executors by value, so only the driver
needs this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
