"""Prebuilt jobs and reports for orders and order lines.

Each is a function of `(spark, data_dir)`, where `data_dir` contains the tables as `<name>.parquet`. Jobs that
write output use a new directory under `spark.checkpoint.dir`, then read the output back and return it.
"""
