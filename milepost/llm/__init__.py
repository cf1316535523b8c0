"""Operators that prepare a text corpus for training a language model.

Nothing else in Milepost depends on this package. Its task code is pickled by value, so executors
need its third-party dependencies but do not need Milepost installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
