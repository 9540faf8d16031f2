"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator (DataFrame in, DataFrame out) and the job that
applies it to a folder of landed tables.  Functions that run in Python workers
travel with the job, so executors need no installed copy of this package.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
