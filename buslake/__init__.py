"""A PySpark data lake, warehouse loader and report library for a city bus network."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side helpers (HTTP client, spreadsheet decoder) by value,
# so the package only has to be installed where the job is submitted.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
