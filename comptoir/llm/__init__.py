"""Preparation of text corpora for language-model training, as Spark jobs."""

import sys

from pyspark import cloudpickle

# Jobs carry the functions of this package with them, so that executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
