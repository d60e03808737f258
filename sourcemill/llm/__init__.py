"""Preparing text corpora for language-model training: scoring, cleaning, de-duplication, mixing and packing."""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with their task, so that workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
