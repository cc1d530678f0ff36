"""Where rows come from and where they go: input tables, CSV files, scratch space and the warehouse."""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
