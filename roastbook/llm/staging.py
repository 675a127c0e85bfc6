"""Intermediate tables in the cluster's shared folder.

A staged table is computed once and read back by several later steps, so a lost
executor costs a reread and not a recomputation. The folder is the one that the
session names in ``spark.checkpoint.dir``. Staged tables are removed when the
application ends.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from roastbook.sources.store import checkpoint_dir


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder path under the shared checkpoint folder, removed when the application ends.

    A session without a checkpoint folder (a local run) gets one of its own.
    """
    base = checkpoint_dir(spark)
    if base is None:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="roastbook-"))
        base = spark.sparkContext.getCheckpointDir()
    path = f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(target)
    files.deleteOnExit(target)
    return path


def staged(df: DataFrame, name: str = "stage") -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back."""
    path = shared_folder(df.sparkSession, name) + "/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
