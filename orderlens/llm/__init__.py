"""Preparation of language-model training data with Spark.

Each module holds one operator with a general interface; ``queries`` applies every
operator to the text tables of a folder. Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with their job, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
