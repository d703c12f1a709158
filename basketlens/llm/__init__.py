"""Operators that prepare text corpora for training language models.

Each module holds one operator and the job that applies it to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with the job, so it need not be
# installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
