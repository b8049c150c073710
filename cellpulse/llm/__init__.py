"""Preparing text for language-model training: filtering, duplicates, leakage, tokens and packing.

Operators take a DataFrame with an id and a text column and return one row per
input row (or per piece, page or record).  They read only the columns they
name, so further columns, whatever they are called, never clash.  Python parts
run on Arrow batches inside Spark tasks and are shipped by value, so executors
need no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
