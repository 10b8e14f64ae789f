"""Spark jobs that transform raw operational data into queryable tables."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few Python functions that run in tasks are serialized with the job.
# Executors need NumPy and Arrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
