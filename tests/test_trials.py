"""Writes tried on a copy of the ledger. Rows that the tests build are made up for them."""

import os

import pytest
from pyspark.sql import functions as F

from roastbook.plans import writes
from roastbook.sources.store import trial_ledger
from roastbook.sources.tables import Tables
from tests.builders import cells, table

CLOSE_KEYS = ["plan_version", "country", "period", "source_type", "forecast"]


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


def test_rebuild_is_repeatable_and_ignores_stored_forecasts(spark, sf):
    t = Tables(spark, sf).with_budget_round()
    store = trial_ledger(spark, t.plan_facts)

    def rebuilt():
        versions, _ = writes.write_forecast_rebuild(t, store)
        rows = store.read([(v,) for v in versions]).groupBy("plan_version", "source_type", "forecast").agg(
            F.count("*").alias("n"), F.sum(F.coalesce("volume", F.lit(0.0))).alias("v"), F.sum(F.coalesce("fap1", F.lit(0.0))).alias("p"))
        return versions, {tuple(r)[:3]: (r.n, pytest.approx(r.v), pytest.approx(r.p)) for r in rows.collect()}

    files = store.files()
    versions, once = rebuilt()
    assert rebuilt() == (versions, once) and versions
    assert all(store.files()[k] == f for k, f in files.items() if k[0] not in versions)
