"""Named jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

A job reads the tables it needs from ``data_dir`` under their declared
schemas, applies operators from ``wasteflow.operators`` and, where the job
produces tables, writes them below the shared folder named by
``spark.checkpoint.dir``. Reference SQL kept beside a job states its result
for tests over DuckDB.
"""
