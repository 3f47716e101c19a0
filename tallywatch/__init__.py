"""Transaction monitoring, compliance reporting and fraud scoring on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few Python functions used in tasks by value, so executors don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
