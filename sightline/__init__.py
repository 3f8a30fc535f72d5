"""Visit analytics, rating models and attraction recommendations on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few executor-side functions are serialized with their tasks. Executors
# then need numpy and pyarrow, but don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
