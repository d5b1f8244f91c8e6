"""Download, format, publish and search daily snapshots of a card catalogue with Spark."""

import sys

from pyspark import cloudpickle

# Pickle the Python helpers used in tasks by value, so the package doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
