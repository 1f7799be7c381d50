"""Spark data processing jobs for a fleet of integration servers.

The jobs partition, count, split and concatenate bulk files; parse, search and summarise logs and
runtime metrics; and convert Japanese text between half-width and full-width forms.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the Arrow kernels by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
