"""Plan versions and the checks every submitted workbook passes before loading.

A submission names its workbook, the job that loads it, the plan version and
country it targets and the months it covers. A workbook is loaded only when its
version is known and not locked; a sales sheet must also start at the version's
first forecast month, and an actuals version takes no forecast. Rejected
workbooks are removed with an anti join before any write, so one bad workbook
never stops the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roastbook.functions import periods


def version_status(plan_versions: DataFrame) -> DataFrame:
    """plan_versions with ``is_locked`` read from the free-text lock flag (``y`` in any case)."""
    return plan_versions.select(
        "plan_version",
        F.col("from_period").alias("v_from"),
        F.col("to_period").alias("v_to"),
        F.coalesce(F.lower(F.trim("locked")) == "y", F.lit(False)).alias("is_locked"),
        F.col("kind").alias("v_kind"),
    )


def _checked(submissions: DataFrame, plan_versions: DataFrame, cells: DataFrame) -> DataFrame:
    """Submissions with their version's horizon, lock and kind, and the first rejection reason."""
    # Both sides come from control tables (one row per version, one per workbook): broadcast them.
    s = submissions.join(F.broadcast(version_status(plan_versions)), "plan_version", "left")
    s = s.withColumn("_hcol", periods.month(F.col("v_from")) + 7)
    # The sales sheet's first forecast header sits in row 2 at column (month of the first forecast month) + 7.
    # At most one header cell per submission matches, so the matched cells are broadcast back.
    headers = (
        cells.filter((F.col("sheet") == "Sales") & (F.col("row") == 2))
        .select("workbook", F.col("col").alias("_hcol"), F.col("value").alias("_header"))
        .join(F.broadcast(s.select("workbook", "_hcol")), ["workbook", "_hcol"], "left_semi")
    )
    s = s.join(F.broadcast(headers), ["workbook", "_hcol"], "left")
    blank = F.col("plan_version").isNull() | (F.trim("plan_version") == "")
    reason = (
        F.when(blank, "blank version")
        .when(F.col("v_from").isNull(), "unknown version")
        .when(F.col("is_locked"), "locked")
        .when(
            (F.col("job") == "sales_volume")
            & ~F.coalesce(F.trim("_header") == F.col("v_from").cast("string"), F.lit(False)),
            "wrong first period",
        )
        .when(
            (F.col("v_kind") == "ACTUALS")
            & (F.col("job") == "ap_actuals_forecast")
            & ~F.coalesce(F.col("mode") == "Actuals", F.lit(False)),
            "forecast to actuals",
        )
    )
    return s.withColumn("reason", reason).drop("_hcol", "_header")


def validate_submissions(submissions: DataFrame, plan_versions: DataFrame, cells: DataFrame) -> DataFrame:
    """One row per submission with the first reason it is rejected, or null when accepted."""
    return _checked(submissions, plan_versions, cells).select(
        "workbook", "job", "plan_version", F.col("reason").isNull().alias("accepted"), "reason"
    )


def accepted_workbooks(
    submissions: DataFrame,
    plan_versions: DataFrame,
    cells: DataFrame,
    *jobs: str,
    latest_per_version: bool = False,
) -> DataFrame:
    """Accepted workbooks of the given jobs with their run parameters and version horizon.

    With ``latest_per_version`` only the greatest workbook name per version is
    kept, which is how a resubmitted workbook replaces an earlier one.
    """
    runs = _checked(submissions.filter(F.col("job").isin(*jobs)), plan_versions, cells)
    runs = runs.filter(F.col("reason").isNull()).drop("reason")
    if latest_per_version:
        # One row per submitted workbook: the window covers a control table, not data.
        w = Window.partitionBy("plan_version")
        runs = runs.withColumn("_latest", F.max("workbook").over(w)).filter(
            F.col("workbook") == F.col("_latest")
        ).drop("_latest")
    return runs


def month_owners(runs: DataFrame) -> DataFrame:
    """The workbook that each month comes from: the newest, by name, of all that cover it.

    ``runs`` has one row per accepted workbook. A workbook covers every month from its from_period to its to_period, also
    those for which it holds no lines. One row per (job, plan_version, country, period).
    """
    months = runs.select(
        "job", "plan_version", "country", "workbook",
        F.explode(periods.months_between(F.col("from_period"), F.col("to_period"))).alias("period"),
    )
    return months.groupBy("job", "plan_version", "country", "period").agg(F.max("workbook").alias("workbook"))
