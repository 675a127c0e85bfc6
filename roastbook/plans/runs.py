"""Run parameters derived from the control tables.

A job in this library processes many versions, countries and months at once;
which ones is decided by data, not by code: submitted workbooks name the
version, country and month they are for, and plan versions carry their
horizon and lock. These helpers turn the control tables into small run frames
that the jobs join against (Spark broadcasts them while they are small).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastbook.functions import periods
from roastbook.sources.store import cut_lineage
from roastbook.sources.submissions import accepted_workbooks, version_status
from roastbook.sources.tables import Tables


def month_close_runs(t: Tables) -> DataFrame:
    """Months to close, each with its newest accepted actuals workbook: (workbook, plan_version, country, period, v_from)."""
    runs = accepted_workbooks(t.submissions, t.plan_versions, t.sheet_cells, "actuals")
    runs = runs.groupBy("plan_version", "country", F.col("from_period").alias("period"), "v_from").agg(F.max("workbook").alias("workbook"))
    # Read back from storage the frame has its true size, so Spark broadcasts it while it is small and the ledger isn't
    # shuffled. Accepted versions are never blank; the filter lets Spark prune the ledger's partitions by them.
    return cut_lineage(runs).filter(F.col("plan_version") > "")


def unlocked_versions(t: Tables) -> DataFrame:
    """Versions open for change: (plan_version, v_from, v_to)."""
    return version_status(t.plan_versions).filter(~F.col("is_locked")).select("plan_version", "v_from", "v_to")


def version_countries(t: Tables) -> DataFrame:
    """The country each version's facts are booked in (one country per version); without facts, the one it is submitted for."""
    booked = t.plan_facts.groupBy("plan_version").agg(F.max("country").alias("booked"))
    submitted = t.submissions.groupBy("plan_version").agg(F.max("country").alias("submitted"))
    return booked.join(submitted, "plan_version", "full").select("plan_version", F.coalesce("booked", "submitted").alias("country"))


def history_window(v_from) -> tuple:
    """The twelve months before a version's first forecast month."""
    start = periods.from_date(F.add_months(periods.to_date(v_from), -12))
    end = periods.from_date(F.add_months(periods.to_date(v_from), -1))
    return start, end


def history_runs(versions: DataFrame, history_from: str | None = None) -> DataFrame:
    """Reference-volume runs: actuals of the twelve months before each version's forecast start.

    They come from the version itself, or from ``history_from``, as a new version has no actuals of its own.
    """
    start, end = history_window(F.col("v_from"))
    source = F.col("plan_version") if history_from is None else F.lit(history_from)
    return versions.select(
        source.alias("source_version"), F.col("plan_version").alias("target_version"),
        start.alias("from_period"), end.alias("to_period"),
    )


def all_version_history_runs(t: Tables) -> DataFrame:
    return history_runs(version_status(t.plan_versions).select("plan_version", "v_from"))


def volume_planning_runs(t: Tables) -> DataFrame:
    """Versions being planned: (plan_version, v_from, country) of accepted sales-volume workbooks."""
    runs = accepted_workbooks(t.submissions, t.plan_versions, t.sheet_cells, "sales_volume", latest_per_version=True)
    # Read back from storage, so that Spark knows the true size and broadcasts the frame. Otherwise the ledger is shuffled
    # by version, and all rows of one version meet in one task.
    return cut_lineage(runs.groupBy("plan_version", "v_from").agg(F.max("country").alias("country")))


def report_parameters(t: Tables) -> dict:
    """Country, plan version, cut-off month and three reference versions of the month-end report.

    The report follows the latest month close: its country, version and month.
    References are the budget of the same year, the previous forecast and the
    actuals version, each among versions with facts in that country; a missing
    reference falls back to the plan version itself. Only these few scalars are
    read on the driver.
    """
    run = month_close_runs(t).orderBy(F.col("period").desc(), F.col("workbook").desc()).first()
    if run is None:
        raise ValueError("no accepted actuals workbook: the month-end report has no month to report on")
    country, plan, cut, p_from = run["country"], run["plan_version"], run["period"], run["v_from"]
    booked = t.plan_facts.filter(F.col("country") == country).select("plan_version").distinct()
    # One row per plan version booked in the country: a control-table-sized list.
    candidates = t.plan_versions.join(booked, "plan_version", "left_semi").select(
        "plan_version", "kind", "from_period"
    ).collect()

    def pick(rows, key):
        rows = sorted(rows, key=key, reverse=True)
        return rows[0]["plan_version"] if rows else plan

    budget = pick([r for r in candidates if r["kind"] == "BUDGET" and r["from_period"] // 100 == p_from // 100],
                  lambda r: r["plan_version"])
    previous = pick([r for r in candidates if r["kind"] == "FORECAST" and r["from_period"] < p_from],
                    lambda r: (r["from_period"], r["plan_version"]))
    actuals = pick([r for r in candidates if r["kind"] == "ACTUALS"], lambda r: r["plan_version"])
    return {"country": country, "plan": plan, "as_of_period": cut, "refs": (budget, previous, actuals)}


def display_slices(t: Tables) -> DataFrame:
    """Closed months (version, country, period) in which displays were sold."""
    return cut_lineage(
        t.plan_facts.filter((F.col("forecast") == F.lit(False)) & (F.coalesce(F.col("displays"), F.lit(0.0)) != 0))
        .select("plan_version", "country", "period")
        .distinct()
    )
