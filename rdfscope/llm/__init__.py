"""Operators that prepare large text corpora for training language models.

Functions that run inside tasks are sent to the executors by value, so the
executors need the third-party libraries but not this package.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
