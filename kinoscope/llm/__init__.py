"""Preparation of text corpora for language-model training, as Spark jobs over document tables."""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks are sent along with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
