"""Vehicle telemetry on Spark: ingest five streaming feeds into a data lake, maintain it and analyse it."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy UDFs by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
