"""Lending-portfolio analytics on Spark: from raw loan events to a registered delinquency model."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the numpy helpers used in tasks are serialized with them. Executors
# then need numpy and pyarrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
