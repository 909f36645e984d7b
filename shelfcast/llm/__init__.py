"""Preparing text corpora for language-model training: filtering, deduplication and packing.

Nothing else in shelfcast depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need shelfcast installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
