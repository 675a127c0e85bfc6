"""Commercial planning and profit-and-loss jobs on Spark.

``roastbook.plans`` holds the jobs (``job(spark, data_dir) -> DataFrame``),
``roastbook.operators`` the DataFrame transformations they are built from,
``roastbook.sources`` readers, workbook loaders and version-partitioned stores,
``roastbook.functions`` column expressions, and ``roastbook.streaming`` the
streaming load of ledger extracts.
"""
