"""End-to-end jobs: ``job(spark, tables_dir, ...) -> DataFrame``.

Each job reads the stored tables in ``tables_dir`` (one ``<name>.parquet`` per table),
runs the operators of ``threadscope.operators`` and returns its result. Jobs that store a
table write it under the shared ``spark.checkpoint.dir`` folder unless given a path.
Where a plain SQL statement states the same result, it sits beside the job as a
``*_SQL`` constant over views named after the tables.
"""
