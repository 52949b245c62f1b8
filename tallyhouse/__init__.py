"""Spark jobs over the exports and logs of databases, search indexes and key-value stores."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few Python helpers that run on executors are serialized with each task,
# and the package does not need to be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
