"""Operators that prepare a text corpus for language model training.

All operators handle edge cases the same way. Null text is treated as empty, and input text is never
truncated. IDs may be null or duplicated: null IDs sort last, and rows with the same ID and text
count as duplicates of one document. Unused columns never affect an operator, regardless of their
names. Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
