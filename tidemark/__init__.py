"""tidemark: reconciliation and ingestion of keyed tables on Apache Spark.

The library compares two versions of a keyed table (cell, row and message
reports), normalises text so that formatting is not mistaken for change,
reads CSV files and tar archives across a cluster, and keeps tables in
Sunday-aligned weekly partitions.  Everything is a function over Spark
DataFrames and Columns; nothing is collected to the driver.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python workers may not have this package installed: ship the code of any
# function used in a UDF or mapInArrow by value rather than by module name.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
