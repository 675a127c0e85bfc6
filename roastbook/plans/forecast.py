"""Forecast build jobs: history keys, split volume, units, pricing, costing, deals, budgets.

Volume planning runs for the versions of accepted sales-volume workbooks;
pricing and costing run for every unlocked version. Reference history is the
twelve actual months before a version's forecast start, from the version itself
or from the one that the caller names in ``history_from``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastbook.operators import costing, deals, enrich, ledger, pricing, reports, volume
from roastbook.plans import budgets
from roastbook.plans import runs as R
from roastbook.plans.imports import forecast_volume_facts
from roastbook.sources import loaders
from roastbook.sources.store import cut_lineage
from roastbook.sources.submissions import accepted_workbooks
from roastbook.sources.tables import Tables


def reference_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive monthly actual volume of active products over each version's history window."""
    t = Tables(spark, data_dir)
    return volume.reference_volume(t.plan_facts, t.sku_master, R.all_version_history_runs(t))


def distribution_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Historical split keys per version, customer, category and alternative product."""
    t = Tables(spark, data_dir)
    ref = volume.reference_volume(t.plan_facts, t.sku_master, R.all_version_history_runs(t))
    return volume.distribution_keys(ref, t.sku_master)


def planning_keys(t: Tables, planning: DataFrame, history_from: str | None = None) -> DataFrame:
    ref = volume.reference_volume(t.plan_facts, t.sku_master, R.history_runs(planning, history_from))
    return volume.distribution_keys(ref, t.sku_master)


def reference_volume_generation(spark: SparkSession, data_dir: str, history_from: str | None = None) -> DataFrame:
    """Whole-percent split keys of the versions being planned, with correction rows."""
    t = Tables(spark, data_dir)
    return volume.round_keys_to_100(planning_keys(t, R.volume_planning_runs(t), history_from))


def _distributed(
    t: Tables, planning: DataFrame | None = None, history_from: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Sales volume and non-zero product splits of the versions being planned."""
    if planning is None:
        planning = R.volume_planning_runs(t)
    keys = planning_keys(t, planning, history_from)
    splits = volume.product_splits(keys, t.sku_master, t.customer_master, planning)
    sales = loaders.load_sales_volume(t.sheet_cells, t.submissions, t.plan_versions)
    return sales, splits


def distribute_volume(spark: SparkSession, data_dir: str, history_from: str | None = None) -> DataFrame:
    """Sales volume of the versions being planned, split to products by historical keys."""
    sales, splits = _distributed(Tables(spark, data_dir), history_from=history_from)
    return volume.distribute_volume(sales, splits)


#: The version whose actual months are the history of versions that have none of their own.
ACTUALS = "ACTUALS"


def seeded_volume(t: Tables, planning: DataFrame, history_from: str | None = ACTUALS) -> DataFrame:
    """``FCVolume`` rows of the versions being planned: their category volume split by another version's history.

    ``planning`` names each version with its start and the country of its sales workbook.
    """
    sales, splits = _distributed(t, planning, history_from)
    product = volume.distribute_volume(sales, splits).join(planning.select("plan_version", "country"), "plan_version")
    keys = {"source_type": "FCVolume", "forecast": True, "promo": "NonPromo", "invoice_channel": "On"}
    return forecast_volume_facts(product.withColumns({k: F.lit(v) for k, v in keys.items()}), t.sku_master)


def seed_forecast_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product forecast volume of every version with a sales workbook, whether or not it has facts yet."""
    t = Tables(spark, data_dir)
    return seeded_volume(t, R.volume_planning_runs(t))


def unsplit_category_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submitted category volume that the seeded forecast lacks, as its splits don't add up to 1."""
    t = Tables(spark, data_dir)
    return volume.unsplit_volume(*_distributed(t, history_from=ACTUALS))


def split_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Splits for planners to edit, from those saved for the version or from history, adding up to 1 per category and month."""
    t = Tables(spark, data_dir)
    saved = loaders.load_saved_splits(t.sheet_cells, t.submissions, t.plan_versions)
    runs = accepted_workbooks(t.submissions, t.plan_versions, t.sheet_cells, "sales_volume", "volume_split")
    _, splits = _distributed(t, runs.select("plan_version", "v_from").distinct(), ACTUALS)
    return volume.propose_splits(splits, saved, t.sku_master)


def volume_distribution_workbook(spark: SparkSession, data_dir: str, history_from: str | None = None) -> DataFrame:
    """Rows of the planners' volume workbook: per customer, product and month, the proposed
    split, the customer-category volume and the resulting product volume."""
    sales, splits = _distributed(Tables(spark, data_dir), history_from=history_from)
    s = splits.select(
        "plan_version", F.col("customer").alias("planning_customer"), F.col("category").alias("planning_category"),
        "period", "sku", "alternative_sku", "split",
    )
    cat = sales.groupBy("plan_version", "planning_customer", "planning_category", "period").agg(
        F.sum("volume").alias("category_volume")
    )
    rows = s.join(cat, ["plan_version", "planning_customer", "planning_category", "period"])
    return rows.select(
        "plan_version", F.col("planning_customer").alias("customer"), F.col("planning_category").alias("category"),
        "sku", "alternative_sku", "period", "split", "category_volume",
        (F.col("category_volume") * F.col("split")).alias("volume"),
    )


def convert_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces, drinks and discs recomputed on forecast rows of every unlocked version."""
    t = Tables(spark, data_dir)
    rows = t.plan_facts.filter(F.col("forecast")).join(R.unlocked_versions(t), "plan_version", "left_semi")
    out = enrich.with_units(rows, t.sku_master)
    return out.select("country", "period", "source_type", "sku", "customer", enrich.M.z("volume").alias("volume"),
                      "pieces", "drinks", "discs")


def forecast_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced forecast rows of every unlocked version."""
    t = Tables(spark, data_dir)
    return pricing.forecast_pricing(t.plan_facts, t.sku_master, t.price_lists, t.trade_terms, R.unlocked_versions(t))


def costing_runs(t: Tables) -> DataFrame:
    """Unlocked versions and their countries, read back from storage: a small frame that Spark broadcasts by its true size."""
    return cut_lineage(R.unlocked_versions(t).select("plan_version").join(R.version_countries(t), "plan_version"))


def forecast_costing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Costed forecast rows and absolute adjustments of every unlocked version."""
    t = Tables(spark, data_dir)
    return costing.forecast_costing(t.plan_facts, t.cost_rates, costing_runs(t))


def forecast_rows(t: Tables, volume_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All forecast rows that follow from product volume, and the budget months that workbooks own.

    The volume is priced and costed, absolute cost adjustments are added, lump-sum deals are allocated on the version's
    actual sales and the priced volume, and budgets come as they were submitted. The volume rows name the versions and the
    country of each, so a version without facts works too.
    """
    volume_rows = cut_lineage(ledger.conform(volume_rows))
    country = cut_lineage(volume_rows.groupBy("plan_version").agg(F.max("country").alias("country")))
    versions = country.select("plan_version")
    priced = pricing.apply_pricing(volume_rows, t.sku_master, t.price_lists, t.trade_terms, versions)
    costed = cut_lineage(costing.apply_per_kg_costs(priced, t.cost_rates))
    adjustments = ledger.conform(costing.absolute_adjustments(t.cost_rates, country))

    deal_set = t.lump_deals.join(versions, "plan_version", "left_semi")
    months = deals.expand_deal_periods(deal_set, t.plan_versions)
    actual = t.plan_facts.filter(F.col("forecast") == F.lit(False)).join(versions, "plan_version", "left_semi")
    base = deals.deal_sales_base(months, t.deal_marks, actual.unionByName(costed), t.sku_master)
    allocated = cut_lineage(deals.allocate_lump_sums(months, base))
    fallback = deals.resolve_fallback_sku(deal_set, t.deal_marks, t.sku_master)
    residual = deals.post_unallocated(months, allocated, fallback)
    postings = ledger.conform(deals.postings_to_facts(allocated.unionByName(residual), country))
    budget_rows, owners = budgets.budget_facts(t, versions=versions)
    return reduce(DataFrame.unionByName, [costed, adjustments, postings, budget_rows]), owners


def planned_rows(t: Tables) -> tuple[DataFrame, DataFrame]:
    """:func:`forecast_rows` of every planned version, from the volume of its edited split sheets or else seeded from history."""
    edited = loaders.load_forecast_volume(t.sheet_cells, t.submissions, t.plan_versions)
    edited = cut_lineage(forecast_volume_facts(edited, t.sku_master))
    seeded = seeded_volume(t, R.volume_planning_runs(t))
    others = seeded.join(edited.select("plan_version").distinct(), "plan_version", "left_anti")
    return forecast_rows(t, edited.unionByName(others))


def rebuild_forecast(t: Tables, planning: DataFrame, history_from: str | None = None) -> DataFrame:
    """The complete new fact rows of each version being planned, with its actual rows and its annual plan.

    Actual rows are kept, but for budget months that a workbook loads anew. ``planning`` names each version's country.
    """
    versions = planning.select("plan_version").distinct()
    rows, owners = forecast_rows(t, seeded_volume(t, planning, history_from))
    actual = t.plan_facts.join(versions, "plan_version", "left_semi").filter(F.col("forecast") == F.lit(False))
    actual = ledger.conform(actual).join(owners, budgets.OWNED, "left_anti")
    subs = t.submissions.join(versions, "plan_version", "left_semi")
    aop = loaders.consolidate_annual_plan(loaders.stage_annual_plan(t.sheet_cells, subs, t.plan_versions))
    return reduce(DataFrame.unionByName, [actual, rows, ledger.conform(aop)])


def rolled_over(facts: DataFrame, source: str, from_period: int, to_period: int, actuals: str = ACTUALS) -> DataFrame:
    """The rows of a new forecast version: its year's actuals up to ``from_period``, and the source's forecast from there on.

    Actuals are taken for the countries that the source has rows in.
    """
    own = facts.filter(F.col("plan_version") == source)
    later = own.filter(F.col("forecast") & F.col("period").between(from_period, to_period))
    earlier = facts.filter(
        (F.col("plan_version") == actuals) & (F.col("forecast") == F.lit(False))
        & (F.col("period") >= from_period // 100 * 100 + 1) & (F.col("period") < from_period)
    )
    return later.unionByName(earlier.join(own.select("country").distinct(), "country", "left_semi").select(*later.columns))


def forecast_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each version being planned and report it by customer and product grouping."""
    t = Tables(spark, data_dir)
    rebuilt = rebuild_forecast(t, R.volume_planning_runs(t))
    return reports.customer_category_pl(rebuilt, t.sku_master, t.customer_master)
