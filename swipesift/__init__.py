"""Feature engineering, screening, training and scoring for card-fraud detection on Spark."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few NumPy helpers used inside tasks are serialized with the task and
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
