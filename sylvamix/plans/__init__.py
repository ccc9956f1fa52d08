"""Batch jobs. Each is a function `job(spark, data, ...)` that returns a DataFrame.

`data` is a directory of `<table>.parquet` inputs, or a mapping from table names to paths. Jobs that
write files also take `out`, which defaults to a new directory under `spark.checkpoint.dir`.
"""
