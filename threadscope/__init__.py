"""threadscope: analytics over large archives of threaded discussions, on Spark.

The package is a set of functions from DataFrames to DataFrames:

* ``sources``   -- readers and writers: raw JSON dumps, typed tables, keyed tables,
  edge lists, bulk-index export files.
* ``functions`` -- column expressions: tokens, id kinds, id hashing, event times.
* ``operators`` -- reusable table operators: current comments, reply pairs, graph
  operators and algorithms, recommendation, search, sentiment, sketches.
* ``plans``     -- end-to-end jobs of the form ``job(spark, tables_dir, ...)`` that
  read the stored tables and return a result DataFrame.
* ``streaming`` -- Structured Streaming versions of the ingest and trend jobs.
"""

__version__ = "0.1.0"
