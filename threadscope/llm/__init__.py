"""Training-data operators: filtering, deduplication, classification, packing and search
over tables of documents, web pages and embeddings.

Functions that run inside tasks are shipped by value, so executors need pyspark, numpy,
pandas and pyarrow, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
