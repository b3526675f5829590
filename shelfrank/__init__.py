"""shelfrank: product recommendation analytics on Spark.

From a product catalogue, a ratings table and a log of rating events the
package computes popularity and trend statistics, item-to-item similarity
(co-ratings, latent factors, tags), matrix-factorisation recommendations
with evaluation and tuning, cold-start suggestions, per-user lists that
update as ratings stream in, and ranked tables ready to serve.

Layout:
  functions/  column-level helpers (text cleaning, vectors, ranking)
  sources/    readers, parsers and writers for tables and text feeds
  operators/  DataFrame -> DataFrame building blocks, one module per domain
  plans/      whole jobs that read named tables from a folder and run operators
  streaming/  Structured Streaming jobs over the application log
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run inside Spark tasks (pandas-backed operators, stream
# state handlers) are shipped by value, so executors need no installed copy
# of this package; shipping it with --py-files works as well.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
