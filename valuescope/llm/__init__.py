"""Operators that prepare a text corpus for training language models."""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with them, so executors need not have this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
