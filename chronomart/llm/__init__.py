"""Operators that prepare a text corpus for language model training.

They read `doc_id` and `text` and ignore all other columns, regardless of name. Nothing else in
the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need the third-party libraries but not chronomart itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
