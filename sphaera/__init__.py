"""sphaera: regression analytics on Spark.

DataFrame-in, DataFrame-out jobs for a neural-network regression workload:
cleaning and splitting delivered sample rows, fitting and applying scalers,
profiling splits, scoring saved networks, error metrics and residual
diagnostics, and analytics over tuning studies (trials, per-epoch history,
pruning and candidate scoring).
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package run inside Arrow UDFs on executors. Pickling them
# by value ships their code with each task, so executors need not have the
# package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
