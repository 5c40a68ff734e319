"""tillwise: retail point-of-sale, catalog and stock analytics as Spark jobs.

Every operator is a function from DataFrames to DataFrames; only the job
functions in :mod:`tillwise.plans` and :mod:`tillwise.streaming` read or write
storage. See README.md for the catalogue of jobs.

The few functions that run in Python workers (Arrow batch functions and the live
stock state function) are shipped to executors by value, so executors do not need
this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
