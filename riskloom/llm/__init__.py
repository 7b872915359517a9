"""Operators that turn a raw text corpus into training data for language models.

All operators treat invalid UTF-8 bytes as the replacement character U+FFFD.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
