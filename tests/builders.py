"""Small hand-built inputs for worked examples. All rows here are made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from roastbook.schema import TABLES


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = TABLES[name]
    full = [{f: r.get(f) for f in schema.fieldNames()} for r in rows]
    return spark.createDataFrame(full, schema)


def cells(spark: SparkSession, workbook: str, sheet: str, grid: dict[tuple[int, int], str]) -> DataFrame:
    return table(
        spark, "sheet_cells",
        [{"workbook": workbook, "sheet": sheet, "row": r, "col": c, "value": v} for (r, c), v in grid.items()],
    )
