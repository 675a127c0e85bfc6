"""Reshaping submitted workbooks, stored as one row per cell, into records.

A workbook arrives as ``(workbook, sheet, row, col, value)`` cells. Fixed
layouts are turned into one record per sheet row with a single hash
aggregation on ``(workbook, sheet, row)``: each wanted column becomes
``max(value) FILTER (col = k)``, so the shuffle carries one partial row per
sheet row and map-side combining does most of the work. Month blocks are then
unpivoted inside the row with ``inline`` over an array of structs, which needs
no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastbook.functions.cells import number, present

SHEET_KEYS = ["workbook", "sheet", "row"]


def sheet_rows(
    cells: DataFrame,
    *,
    first_row: int,
    needs: int,
    columns: dict[str, int],
    keep_empty_needs: bool = False,
) -> DataFrame:
    """One record per sheet row from ``first_row`` on whose ``needs`` cell holds text.

    ``columns`` maps an output name to a 1-based column number; the output
    carries the raw cell text (null when the cell is absent).
    """
    wanted = sorted(set(columns.values()) | {needs})
    body = cells.filter((F.col("row") >= first_row) & F.col("col").isin(wanted))
    aggs = [F.max(F.when(F.col("col") == c, F.col("value"))).alias(name) for name, c in columns.items()]
    aggs.append(F.max(F.when(F.col("col") == needs, F.col("value"))).alias("_needs"))
    rows = body.groupBy(*SHEET_KEYS).agg(*aggs)
    if not keep_empty_needs:
        rows = rows.filter(present(F.col("_needs")))
    return rows.drop("_needs")


def sheet_records(
    cells: DataFrame,
    *,
    first_row: int,
    needs: int,
    text: dict[str, int],
    numbers: dict[str, int],
) -> DataFrame:
    """Like :func:`sheet_rows`, with the ``numbers`` columns parsed to doubles.

    Number cells are pivoted in a hash aggregation over doubles (a blank, error or
    text cell reads as null); only the few text columns take the string pivot.
    Both aggregate on the sheet-row key, so joining them needs no further shuffle.
    """
    rows = sheet_rows(
        cells.filter(F.col("col").isin(sorted(set(text.values()) | {needs}))),
        first_row=first_row, needs=needs, columns=text,
    )
    parsed = cells.filter((F.col("row") >= first_row) & F.col("col").isin(sorted(set(numbers.values()))))
    nums = parsed.groupBy(*SHEET_KEYS).agg(
        *[F.max(F.when(F.col("col") == c, number(F.col("value")))).alias(name) for name, c in numbers.items()]
    )
    return rows.join(nums, SHEET_KEYS, "left")


def header_cells(cells: DataFrame, positions: dict[str, tuple[int, int]]) -> DataFrame:
    """One record per (workbook, sheet) with the text of fixed header cells (row, col)."""
    conds = [(F.col("row") == r) & (F.col("col") == c) for r, c in positions.values()]
    any_cond = conds[0]
    for c in conds[1:]:
        any_cond = any_cond | c
    aggs = [
        F.max(F.when((F.col("row") == r) & (F.col("col") == c), F.col("value"))).alias(name)
        for name, (r, c) in positions.items()
    ]
    return cells.filter(any_cond).groupBy("workbook", "sheet").agg(*aggs)


def unpivot_months(rows: DataFrame, prefix: str, *, value: str = "cell", extra: dict[str, str] | None = None) -> DataFrame:
    """Turn the twelve ``{prefix}{m}`` columns into rows ``(month, cell)``.

    ``extra`` pairs further per-month columns by their own prefix, so a split
    and a volume of the same month stay on one row.
    """
    extra = extra or {}
    entries = []
    for m in range(1, 13):
        fields = [F.lit(m).alias("month"), F.col(f"{prefix}{m}").alias(value)]
        fields += [F.col(f"{p}{m}").alias(name) for name, p in extra.items()]
        entries.append(F.struct(*fields))
    month_cols = [f"{prefix}{m}" for m in range(1, 13)]
    for p in extra.values():
        month_cols += [f"{p}{m}" for m in range(1, 13)]
    keep = [c for c in rows.columns if c not in month_cols]
    return rows.select(*keep, F.inline(F.array(*entries)))
