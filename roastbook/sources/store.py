"""Ledger tables on shared storage: Parquet in partitions that jobs replace one by one.

The fact ledger is partitioned by plan version and source type, other tables by plan version. A job names the slices it
restates and gives their complete new content. All of them are written in one Spark job, which swaps the new files in
when every task is done; a slice whose new content is empty is emptied. Other partitions keep their files, so reloading
a budget never rewrites the volume plan or the actuals of its version, and a rerun after a failure gives the same table.

Writes assume one writer per slice at a time, as version locks already do.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from roastbook.schema import FACTS


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``, if any."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        spark.sparkContext.setCheckpointDir(d)
        return spark.sparkContext.getCheckpointDir()
    return None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise an intermediate result as Parquet in the shared checkpoint folder.

    Later stages then read the written files, so a lost executor never forces the
    stages before this point to run again. Parquet keeps the result columnar and
    is written once (an RDD checkpoint would compute the plan twice and serialise
    rows). The copy is removed when the application ends. With no checkpoint folder configured the plan is returned unchanged and
    Spark recomputes lost work from its inputs.
    """
    base = checkpoint_dir(df.sparkSession)
    if not base:
        return df
    path = f"{base.rstrip('/')}/roastbook-stage-{uuid.uuid4().hex}"
    df.write.parquet(path)
    p, fs = _fs_path(df.sparkSession, path)
    fs.deleteOnExit(p)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder path under the shared checkpoint folder, removed when the application ends."""
    base = checkpoint_dir(spark)
    if base is None:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder")
    path = f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    p, fs = _fs_path(spark, path)
    fs.mkdirs(p)
    fs.deleteOnExit(p)
    return path


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


#: Partitions whose files one task keeps open. If it meets more of them, Spark sorts the rows that are left.
OPEN_FILES = 16


@contextmanager
def _unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Partitioned writes put each row straight into the open file of its partition.

    By default Spark first sorts all rows of a task by partition. Most of a fact row's columns are empty: in a file they take
    next to no room, but in a sort each takes its full width. A session that has a limit of its own keeps it.
    """
    limit = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(limit)
    if before == "0":
        spark.conf.set(limit, str(OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(limit, before)


class VersionedStore:
    """A table at ``path`` with a fixed schema, partitioned by ``plan_version``."""

    #: Partition columns and the expressions they hold. A slice is a tuple of values of the first of them.
    layout = {"plan_version": "plan_version"}

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        """``rows`` in the table's schema, with the columns that partition it."""
        cols = [
            (F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in self.schema.fields
        ]
        return rows.select(*cols).withColumns({c: F.expr(e) for c, e in self.layout.items() if c != e})

    def _stored(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self._laid_out(self.spark.createDataFrame([], self.schema))
        extra = [c for c in self.layout if c not in self.schema.fieldNames()]
        schema = StructType([*self.schema.fields, *[StructField(c, StringType()) for c in extra]])
        return self.spark.read.schema(schema).parquet(self.path)

    def _within(self, slices: Iterable[tuple[str, ...]]) -> Column:
        """Whether a row is in one of the slices, by partition columns alone, so that Spark skips all other partitions."""
        slices = list(slices)
        names = [F.col(c) for c in list(self.layout)[: len(slices[0])]] if slices else []
        return F.concat_ws("\n", *names).isin(["\n".join(s) for s in slices]) if slices else F.lit(False)

    def read(self, slices: Iterable[tuple[str, ...]] | None = None) -> DataFrame:
        """The table, or only the given slices of it."""
        rows = self._stored()
        if slices is not None:
            rows = rows.filter(self._within(slices))
        return rows.select(*self.schema.fieldNames())

    def create(self, rows: DataFrame) -> None:
        """Write an initial table."""
        with _unsorted_writes(rows.sparkSession):
            self._evenly(self._laid_out(rows)).write.mode("errorifexists").partitionBy(*self.layout).parquet(self.path)

    def _evenly(self, rows: DataFrame) -> DataFrame:
        """Each partition's rows in few tasks, so that it gets few files; adaptive execution splits large partitions."""
        return rows.hint("rebalance", *self.layout)

    def files(self) -> dict[tuple[str, ...], set[str]]:
        """The paths of the data files of each partition, from the folder listing alone."""
        found: dict[tuple[str, ...], set[str]] = {}
        if path_exists(self.spark, self.path):
            pattern, fs = _fs_path(self.spark, "/".join([self.path, *(f"{c}=*" for c in self.layout), "part-*"]))
            for status in fs.globStatus(pattern) or []:
                path = status.getPath().toString()
                folders = path.split("/")[-len(self.layout) - 1 : -1]
                found.setdefault(tuple(unquote(f.partition("=")[2]) for f in folders), set()).add(path)
        return found

    def replace_slices(self, rows: DataFrame, slices: Iterable[tuple[str, ...]]) -> int:
        """Replace whole slices with ``rows``, their complete new content; rows outside them are not written.

        ``rows`` may be computed from the table itself. Returns the number of rows written.
        """
        slices = list(slices)
        if not slices:
            return 0
        before = {k: f for k, f in self.files().items() if k[: len(slices[0])] in set(slices)}
        counted = Observation("written rows")
        new = self._laid_out(rows).filter(self._within(slices)).observe(counted, F.count(F.lit(1)).alias("rows"))
        with _unsorted_writes(rows.sparkSession):
            (
                self._evenly(new).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy(*self.layout).parquet(self.path)
            )
        after = self.files()
        content = StructType([f for f in self.schema.fields if f.name not in self.layout])
        for values, files in before.items():
            if after.get(values) == files:  # nothing was written here: the slice has no rows any more
                folder = min(files).rpartition("/")[0]
                self.spark.createDataFrame([], content).write.mode("overwrite").parquet(folder)
        return counted.get["rows"]

    def replace_versions(self, rows: DataFrame, versions: Iterable[str]) -> int:
        """Replace everything of ``versions`` with ``rows``. A version with no rows is emptied."""
        return self.replace_slices(rows, [(v,) for v in versions])


#: Source types as partitions of the ledger: those of deals, which name single deals, are held together by kind.
SOURCE_GROUP = "coalesce(nullif(regexp_extract(source_type, '^FD(Fol|LF|TPR)', 0), ''), source_type)"


class FactStore(VersionedStore):
    """Plan facts at ``path``, partitioned by plan version and source type."""

    layout = {"plan_version": "plan_version", "source_group": SOURCE_GROUP}

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, FACTS)


def trial_ledger(spark: SparkSession, facts: DataFrame) -> FactStore:
    """A copy of a ledger in the shared checkpoint folder, to try a write on before it is made."""
    ledger = FactStore(spark, f"{shared_folder(spark, 'trial-ledger')}/plan_facts")
    ledger.create(facts)
    return ledger


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs_path(spark, path)
    return fs.exists(p)
