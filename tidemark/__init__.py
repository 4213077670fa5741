"""tidemark: batch and streaming ETL and data-quality jobs on Apache Spark.

Two families of jobs live here:

* Orders: landed order CSV records are validated field by field, split into
  clean orders and rejected rows (with every reason), and summarised in a
  quality report.
* Medallion: recorded API responses are landed as Bronze users, posts and
  comments; Silver joins posts to authors and comment counts, counts words and
  ranks each author's posts; Gold summarises Silver per author name.

Every operator is a DataFrame -> DataFrame (or Column -> Column) function so
that Catalyst plans, prunes and pushes down the whole job.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions of this package that run on executors (pandas UDFs, the
# fetch policy) are shipped by value, so executors need not have it installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
