"""lakepress: zipped CSV exports to queryable Parquet tables, as Spark jobs.

Functions of this package that run inside Spark tasks are shipped to the
Python workers by value, so executors need no installed copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
