"""Corpus preparation for language-model training: filtering, de-duplication, mixing, packing, search, archives.

Every module has an operator from DataFrame to DataFrame with its own options, and a ``*_job(spark,
folder)`` function that applies it to the tables of a dataset folder.  Python helpers that run on
executors travel with each task, so the package need not be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
