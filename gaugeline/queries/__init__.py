"""Entry points that run each job against a data folder, all with the signature `(spark, data_dir)`.

A data folder contains a store's tables and packed deliveries, each as `<name>.parquet`, and is treated as
read-only. All job output goes to a new folder under `spark.checkpoint.dir`, so these functions are a safe way
to preview the result of a load.
"""
