"""Meridian: Spark DataFrame jobs for payment, web-traffic and journal analytics.

Every public operator takes and returns a ``pyspark.sql.DataFrame`` so that jobs
compose with ``DataFrame.transform`` and Catalyst sees the whole plan.
"""

import sys

from pyspark import cloudpickle

# Functions run inside tasks (file decoders, lookups) travel with the task, so
# executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["catalog", "session"]
