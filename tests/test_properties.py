"""Laws that must hold on the whole test tables, and the shape of the physical plans."""

import os

import pytest
from pyspark.sql import functions as F

from roastbook.functions import measures as M
from roastbook.operators import deals, pricing
from roastbook.plans import  forecast, reporting
from roastbook.plans import runs as R
from roastbook.schema import MEMO, MONEY
from roastbook.sources.tables import Tables


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_ebit_is_the_sum_of_all_non_memo_money_columns(spark, sf):
    t = Tables(spark, sf)
    direct = M.total([c for c in MONEY if c not in MEMO])
    bad = t.plan_facts.select(M.ebit().alias("e"), direct.alias("d")).filter(F.abs(F.col("e") - F.col("d")) > 1e-6)
    assert bad.count() == 0


def test_rounded_keys_sum_to_100(spark, sf):
    keys = forecast.reference_volume_generation(spark, sf)
    sums = keys.groupBy("plan_version", "customer", "sales_planning").agg(F.sum("key_percent").alias("s"))
    assert keys.count() > 0
    assert sums.filter(F.col("s") != 100).count() == 0


def test_allocation_plus_residual_equals_instalment_to_the_cent(spark, sf):
    t = Tables(spark, sf)
    months = deals.expand_deal_periods(t.lump_deals, t.plan_versions)
    alloc = deals.allocate_lump_sums(months, deals.deal_sales_base(months, t.deal_marks, t.plan_facts, t.sku_master))
    fallback = deals.resolve_fallback_sku(t.lump_deals, t.deal_marks, t.sku_master)
    resid = deals.post_unallocated(months, alloc, fallback)
    posted = alloc.select("deal_key", "period", "amount").unionByName(resid.select("deal_key", "period", "amount"))
    per_month = posted.groupBy("deal_key", "period").agg(F.sum("amount").alias("posted"))
    check = months.join(per_month, ["deal_key", "period"], "left").select(
        F.abs(F.coalesce("posted", F.lit(0.0)) + F.col("instalment")).alias("gap"))
    assert months.count() > 0
    assert check.filter(F.col("gap") >= 0.005).count() == 0


def test_pricing_keeps_the_row_count(spark, sf):
    t = Tables(spark, sf)
    out = pricing.apply_pricing(t.plan_facts, t.sku_master, t.price_lists, t.trade_terms, R.unlocked_versions(t))
    assert out.count() == t.plan_facts.count()


def test_ytd_plus_ytg_is_full_year(spark, sf):
    out = reporting.ytd_ytg(spark, sf)
    bad = out.filter(F.abs(F.col("ytd_ebit") + F.col("ytg_ebit") - F.col("fy_ebit")) > 1e-6)
    assert out.count() > 0 and bad.count() == 0


def test_pl_measures_keeps_every_row(spark, sf):
    assert reporting.pl_measures(spark, sf).count() == Tables(spark, sf).plan_facts.count()


def test_reports_prune_unused_columns(spark, sf):
    plan = reporting.customer_category_pl(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "drinks" not in plan and "discs" not in plan


def test_rebuild_keeps_actuals_and_posts_the_distributed_volume(spark, sf):
    t = Tables(spark, sf)
    planning = R.volume_planning_runs(t)
    rebuilt = forecast.rebuild_forecast(t, planning)
    versions = planning.select("plan_version")
    actual_before = t.plan_facts.join(versions, "plan_version", "left_semi").filter(~F.col("forecast"))
    actual_after = rebuilt.filter(~F.col("forecast"))
    assert actual_before.count() == actual_after.count() > 0
    fc = rebuilt.filter(F.col("source_type") == "FCVolume").agg(F.sum("volume")).first()[0]
    dist = forecast.distribute_volume(spark, sf).agg(F.sum("volume")).first()[0]
    assert fc == pytest.approx(dist, rel=1e-9)
    deal_rows = rebuilt.filter(F.col("source_type").startswith("FD"))
    assert deal_rows.filter(F.col("forecast") != F.lit(True)).count() == 0
