"""Corpus preparation for language model training: filtering, deduplication, mixing and sharding."""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy and pyarrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
