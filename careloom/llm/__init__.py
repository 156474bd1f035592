"""Operators that prepare a text corpus for training a language model.

Nothing else in the library depends on this package. Its task code is pickled by value, so
executors need its third-party dependencies installed but not ``careloom`` itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
