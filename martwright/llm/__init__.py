"""Operators that turn a raw text corpus into training data for language models.

All operators follow three conventions. Null text is treated as empty. Only the specified columns are read, so
other columns never cause conflicts, whatever their names. Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
