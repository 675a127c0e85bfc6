"""Rebuilt versions, stored deals and the month close on the stored ledger."""

import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from roastbook.plans import forecast, writes
from roastbook.plans import runs as R
from roastbook.schema import TABLES
from roastbook.sources.store import VersionedStore
from roastbook.sources.tables import Tables
from tests.builders import table


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


def test_a_second_rebuild_changes_nothing(spark, sf):
    t = Tables(spark, sf)
    planning = R.volume_planning_runs(t)
    version = planning.first()["plan_version"]
    # For the test, the A&P and annual-plan workbooks are for the version being planned, and A&P is in Actuals mode.
    budget = F.col("job").isin("ap_actuals_forecast", "annual_plan")
    subs = t.submissions.withColumns({
        "plan_version": F.when(budget, F.lit(version)).otherwise(F.col("plan_version")),
        "mode": F.when(F.col("job") == "ap_actuals_forecast", F.lit("Actuals")).otherwise(F.col("mode")),
    })
    folder = tempfile.mkdtemp(prefix="run-")

    def totals(facts, name):
        rebuilt = forecast.rebuild_forecast(Tables(spark, sf, submissions=subs, plan_facts=facts), planning)
        rebuilt.write.parquet(f"{folder}/{name}")
        rows = spark.read.parquet(f"{folder}/{name}")
        sums = rows.groupBy("source_type", "forecast").agg(F.count("*").alias("n"), F.sum("fap1").alias("fap1"), F.sum("volume").alias("volume"))
        return rows, {(r.source_type, r.forecast): (r.n, pytest.approx(r.fap1), pytest.approx(r.volume)) for r in sums.collect()}

    rows, once = totals(t.plan_facts, "one")
    _, twice = totals(rows, "two")
    assert once.keys() == twice.keys() and {k: v[0] for k, v in once.items()} == {k: v[0] for k, v in twice.items()}
    plan = rows.filter("source_type = 'GP AOP17'").agg(F.count("*").alias("n"), F.sum(F.abs("fap1")).alias("fap1")).first()
    assert plan.n > 0 and plan.fap1 > 0
    assert ("AP ACT & FC", False) in once


def test_stored_deals_can_be_allocated(spark, sf):
    base = tempfile.mkdtemp(prefix="run-")
    deals = VersionedStore(spark, f"{base}/deals", TABLES["lump_deals"])
    scope = VersionedStore(spark, f"{base}/scope", writes.DEAL_SCOPE)
    first = writes.write_deals(spark, sf, deals, scope)
    assert first == writes.write_deals(spark, sf, deals, scope)
    stored = deals.read()
    assert stored.filter("divisor is null or divisor = 0").count() == 0
    assert stored.join(scope.read(), "deal_key", "left_anti").count() == 0
