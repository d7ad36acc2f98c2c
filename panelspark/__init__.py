"""Panel-data analytics on Spark.

A panel is many entities (counties) measured over time (years). The package
loads and validates a raw feed of yearly mortality rates, keeps the current
revision of every key, reshapes it into per-county series, fits pooled linear
and ridge models and per-county AR and ARIMA models, backtests and extends
forecasts, screens topic features by correlation, and writes reports.

Every function takes and returns DataFrames (or writes to a path it is given);
heavy work stays in Spark, and only bounded results (a k x k matrix, a handful
of scalars) ever reach the driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Executors may not have this package on their path. Pickling its functions
# by value ships the per-batch kernels (Arrow and pandas UDF bodies) with the
# tasks, so nothing needs installing on the cluster.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
