"""Sign-up and booking reports, schedule loads and reminder campaigns on PySpark."""

import sys

from pyspark import cloudpickle

# Pickle by value so that the few functions used in Python tasks are serialised with the task and
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
