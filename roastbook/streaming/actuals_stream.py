"""Streaming load of ledger extract lines: month actuals kept current as cells arrive.

Extract cells arrive as files of ``(workbook, sheet, row, col, value)`` in any
order and split; a line's cells may come in several files. Each micro-batch:

1. lands its cells under ``landing/batch=<id>/workbook=<name>`` (overwritten if
   the batch is replayed after a failure, so replays never double-count);
2. recomputes the posted lines of the workbooks it touched, plus workbooks
   whose submission has arrived since, from all landed cells of those workbooks
   (each start of the stream does so too, for submissions after the last cells);
3. replaces those workbooks' partitions of the output with dynamic partition
   overwrite;
4. optionally closes the touched months into the fact ledger (actuals replaced,
   display corrections and units recomputed), replacing the closed versions.

Progress lives in the query's checkpoint folder, so a restarted stream resumes
after the last committed batch without losing or repeating lines. The final
output equals the batch load of all cells read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roastbook.plans.month_end import close_into
from roastbook.plans.runs import month_close_runs
from roastbook.schema import TABLES, struct_of
from roastbook.sources import loaders
from roastbook.sources.store import FactStore, cut_lineage, path_exists
from roastbook.sources.tables import Tables

STREAM_COLUMNS = [
    "workbook", "row", "plan_version", "period", "sku", "customer", "invoice_channel", "volume_type", "volume",
    "gos_fap1", "cost_of_sales",
]
STREAM_SCHEMA = struct_of(
    "workbook string, row int, plan_version string, period int, sku string, customer string, "
    "invoice_channel string, volume_type string, volume double, gos_fap1 double, cost_of_sales double"
)


def _close_months(spark: SparkSession, landed: DataFrame, lines: DataFrame, submissions: DataFrame, touched: list[str],
                  tables_dir: str, store: FactStore) -> None:
    """Close the months of the touched workbooks into the ledger at ``store``, each from its newest accepted workbook."""
    t = Tables(spark, tables_dir, sheet_cells=landed, submissions=submissions)
    close_into(t, month_close_runs(t).filter(F.col("workbook").isin(touched)), store, lines)


def _poster(spark: SparkSession, submissions_path: str, landing_path: str, output_path: str,
            tables_dir: str | None, store: FactStore | None):
    """A function that posts the landed lines of workbooks that have a submission.

    It takes the frame of workbooks with new cells, or None. Workbooks whose
    submission arrived after their last cells are posted as well; a small table
    beside the landed cells names those that are done.
    """
    posted_path = f"{landing_path.rstrip('/')}-posted"

    def post(touched: DataFrame | None = None) -> None:
        landed = spark.read.schema(TABLES["sheet_cells"]).parquet(landing_path).select(*TABLES["sheet_cells"].fieldNames())
        submissions = spark.read.schema(TABLES["submissions"]).parquet(submissions_path)
        waiting = landed.select("workbook").distinct()
        if path_exists(spark, posted_path):
            waiting = waiting.join(spark.read.schema("workbook string").parquet(posted_path), "workbook", "left_anti")
        if touched is not None:
            waiting = waiting.unionByName(touched)
        due = waiting.distinct().join(submissions, "workbook", "left_semi")
        # The workbooks to post are named before the output is rewritten: those of this batch and of late submissions.
        names = [r["workbook"] for r in due.collect()]
        if not names:
            return
        cells = landed.filter(F.col("workbook").isin(names))
        lines = loaders.load_actuals_lines(cells, submissions)
        if store is not None:  # the month close reads them again
            lines = cut_lineage(lines)
        (
            lines.select(*STREAM_COLUMNS)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("workbook")
            .parquet(output_path)
        )
        if store is not None:
            arrived = submissions.join(landed.select("workbook").distinct(), "workbook", "left_semi")
            _close_months(spark, cells, lines, arrived, names, tables_dir, store)
        spark.createDataFrame([(n,) for n in names], "workbook string").coalesce(1).write.mode("append").parquet(posted_path)

    return post


def _process_batch(spark: SparkSession, landing_path: str, post):
    def run(batch: DataFrame, batch_id: int) -> None:
        # Landed cells are partitioned by batch and workbook: a replayed batch overwrites
        # its own folder, and recomputing a workbook reads only that workbook's cells.
        batch.write.mode("overwrite").partitionBy("workbook").parquet(f"{landing_path}/batch={batch_id}")
        post(batch.select("workbook").distinct())

    return run


def start_actuals_stream(
    spark: SparkSession,
    cells_path: str,
    submissions_path: str,
    output_path: str,
    landing_path: str,
    checkpoint_path: str,
    *,
    available_now: bool = True,
    tables_dir: str | None = None,
    store: FactStore | None = None,
) -> StreamingQuery:
    """Start the stream over extract cell files in ``cells_path``; returns the running query.

    With a fact ``store`` (and ``tables_dir`` holding plan versions, products and the
    display bill of materials), every batch also closes the months of the touched,
    accepted workbooks into the ledger, replacing those versions' partitions.
    """
    post = _poster(spark, submissions_path, landing_path, output_path, tables_dir, store)
    if path_exists(spark, landing_path):
        post()
    cells = (
        spark.readStream.schema(TABLES["sheet_cells"]).parquet(cells_path).filter(F.col("sheet") == "Extract")
    )
    writer = cells.writeStream.foreachBatch(
        _process_batch(spark, landing_path, post)
    )
    writer = writer.option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_actuals_state(spark: SparkSession, output_path: str) -> DataFrame:
    """The current posted lines, one per extract line; none before the first workbook is posted."""
    if not path_exists(spark, output_path):
        return spark.createDataFrame([], STREAM_SCHEMA)
    return spark.read.schema(STREAM_SCHEMA).parquet(output_path).select(*STREAM_COLUMNS)
