"""Catalogue analytics and recommendations for a music catalogue, on Spark.

The package turns raw text exports of a music catalogue into typed tables and
answers catalogue, recommendation, change-log and statistics questions over
them with the DataFrame, MLlib and Structured Streaming APIs.

Layout:

* ``functions`` - column-expression rules (parsing integer text, cleaning HTML,
  list literals, vector arithmetic) that stay inside Spark's code generation.
* ``sources`` - reading raw tables and writing tables, CSV and JSON.
* ``operators`` - reusable DataFrame operators: keep-first/last per key, top-k
  per key, reference checks, blockwise exact vector search.
* ``plans`` - the jobs themselves, one module per domain.
* ``streaming`` - the reaction log consumed as a stream.
"""

import sys

from pyspark import cloudpickle

from tessitura.catalog import Catalog

# Ship this package's code with the Python tasks that use it (pandas functions,
# scorers), so executors run them without the package being installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["Catalog"]
