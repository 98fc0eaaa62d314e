"""hirelens: job-posting analytics on Apache Spark.

The package turns raw job-search responses into three published tables
(ads, skills and the links between them), checks their integrity, publishes
them to files or databases, and answers hiring questions over them.  Every
operator is a function from DataFrames to a DataFrame, so it composes with
any Spark plan and runs unchanged from a laptop to a large cluster.
"""

import sys

__version__ = "0.1.0"

# The few Python functions that run inside tasks (vectorized UDFs and
# mapInPandas steps) are shipped by value, so executors need not have the
# package installed or on their path.
try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
