"""factorflow: online matrix-factorization recommendation on Spark.

Ratings, user vectors and item vectors live in distributed tables. The
library folds a rating log into a current rating matrix, trains vectors by
stochastic gradient descent (sequential inside conflict-free blocks, blocks
in parallel), scores pairs in batch or on a stream, and tracks prediction
error as the model learns.

Subpackages:

* ``functions`` - column expressions (dot products, seeded initial vectors,
  SGD steps, rating predicates).
* ``sources``   - table readers with explicit schemas, the legacy text
  export parser, and the model store.
* ``operators`` - DataFrame-to-DataFrame building blocks.
* ``plans``     - one job per named query, reading a folder of tables.
* ``streaming`` - Structured Streaming jobs (ingest, train, score).
"""

import sys

from pyspark import cloudpickle

from factorflow.config import ModelConfig

# Python workers need not have this package installed: functions that run there are shipped by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["ModelConfig"]
