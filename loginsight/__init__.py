"""loginsight: login-traffic analytics and forecasting for many tenants on Spark.

The library turns the transactions topic (one JSON login message per row), the
source login table and the HTTP landing folder into per-tenant totals,
15-minute count series, gap-filled series and walk-forward forecasts. Every
operator is a ``DataFrame -> DataFrame`` function shared by batch jobs and
Structured Streaming; I/O lives in ``sources`` and ``streaming``.
"""

import sys

from pyspark import cloudpickle

from loginsight.config import ForecastConfig, DEFAULTS

__all__ = ["ForecastConfig", "DEFAULTS"]

# Functions that run in Python workers travel with their task, so executors
# need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
