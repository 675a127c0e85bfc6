"""Lump-sum trade deals: spread each deal over its months and over products by sales share.

A deal is an amount for one customer, over a range of months, for the pricing
levels marked on its sheet. Instead of one query per deal, every deal is
expanded into its months at once, so the month range becomes an equi-join key
against the facts. None of the posted measures feeds net invoiced sales, so
deals never influence each other and all of them allocate in one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastbook.functions import measures as M
from roastbook.functions import periods

# Deal kind and the fact column its allocation posts to.
DEAL_MEASURES = {"Fol": "discount3_eur", "LF": "ta_bdf_off_inv_tas", "TPR": "discount4_fix"}
DEFAULT_FALLBACK_SKU = "9000000"
PLANNING_SKU_PREFIX = "Planning SKU"


def _measure_of(kind):
    return F.create_map(*[F.lit(x) for kv in DEAL_MEASURES.items() for x in kv])[kind]


def deal_source_type(kind, deal_id):
    """``FD`` + kind + the last seven characters of the deal id."""
    return F.concat(F.lit("FD"), kind, F.substring(deal_id, -7, 7))


def expand_deal_periods(lump_deals: DataFrame, plan_versions: DataFrame) -> DataFrame:
    """One instalment row per deal and month, from max(deal start, forecast start) to deal end."""
    v = plan_versions.select("plan_version", F.col("from_period").alias("_v_from"))
    deals = lump_deals.filter(F.col("divisor") != 0).join(v, "plan_version")
    start = F.greatest(F.col("from_period"), F.col("_v_from"))
    return deals.select(
        "deal_key", "plan_version", "kind", "customer", "deal_id",
        F.explode(periods.months_between(start, F.col("to_period"))).alias("period"),
        (F.col("amount") / F.col("divisor")).alias("instalment"),
    )


def deal_levels(deal_marks: DataFrame) -> DataFrame:
    return deal_marks.select("deal_key", "condition_level").distinct()


def deal_sales_base(deal_months: DataFrame, deal_marks: DataFrame, facts: DataFrame, sku_master: DataFrame) -> DataFrame:
    """NIS per deal month, product and promo flag within the deal's customer and levels, with the month total.

    Facts are first reduced to the (version, customer, month) cells any deal
    touches and summed per product and promo flag, so the join with the deal
    scope sees one row per product instead of every posting, and a customer that
    holds a large share of the ledger is combined map-side before any shuffle.
    """
    months = deal_months.select("deal_key", "plan_version", "customer", "period")
    touched = months.select("plan_version", "customer", "period").distinct()
    sales = (
        M.with_subtotals(facts.join(touched, ["plan_version", "customer", "period"], "left_semi"))
        .groupBy("plan_version", "customer", "period", "sku", "promo")
        .agg(F.sum(M.staged("nis")).alias("_nis"))
        .join(sku_master.select("sku", "condition_level"), "sku")
    )
    scope = months.join(deal_levels(deal_marks), "deal_key")
    base = sales.join(scope, ["plan_version", "customer", "period", "condition_level"]).groupBy(
        "deal_key", "period", "sku", "promo"
    ).agg(F.sum("_nis").alias("nis"))
    # Sales that offset each other leave floating noise in place of 0, by which no share may be divided.
    total, size = F.sum("nis"), F.sum(F.abs("nis"))
    totals = base.groupBy("deal_key", "period").agg(F.when(F.abs(total) > size * 1e-12, total).otherwise(0.0).alias("month_total"))
    return base.join(totals, ["deal_key", "period"])


def allocate_lump_sums(deal_months: DataFrame, base: DataFrame) -> DataFrame:
    """Each deal month's instalment over its sales base by NIS share, posted as negative forecast amounts."""
    dm = deal_months.select("deal_key", "period", "plan_version", "kind", "customer", "deal_id", "instalment")
    rows = base.join(dm, ["deal_key", "period"])
    amount = F.when(
        F.col("month_total") != 0, -(F.col("nis") / F.col("month_total")) * F.col("instalment")
    ).otherwise(F.lit(0.0))
    return rows.select(
        "deal_key", "plan_version", "period",
        deal_source_type(F.col("kind"), F.col("deal_id")).alias("source_type"),
        F.lit(True).alias("forecast"), "sku", "customer", "promo",
        _measure_of(F.col("kind")).alias("measure"), amount.alias("amount"),
    )


def resolve_fallback_sku(lump_deals: DataFrame, deal_marks: DataFrame, sku_master: DataFrame) -> DataFrame:
    """The planning SKU that takes a deal's unallocated amounts.

    If the deal's levels span exactly one (non-null) profit centre, that centre's
    planning SKU (smallest SKU whose description starts ``Planning SKU``), else
    the default planning SKU.
    """
    centres = (
        deal_levels(deal_marks)
        .join(sku_master.select("condition_level", "profit_center"), "condition_level")
        .select("deal_key", "profit_center")
        .distinct()
        .groupBy("deal_key")
        .agg(F.count(F.lit(1)).alias("_n"), F.max("profit_center").alias("_pc"))
    )
    planning = (
        sku_master.filter(F.col("description").startswith(PLANNING_SKU_PREFIX) & F.col("profit_center").isNotNull())
        .groupBy("profit_center")
        .agg(F.min("sku").alias("_psku"))
    )
    d = lump_deals.select("deal_key").join(centres, "deal_key", "left")
    d = d.join(planning, (d._n == 1) & (d._pc == planning.profit_center), "left")
    return d.select("deal_key", F.coalesce(F.col("_psku"), F.lit(DEFAULT_FALLBACK_SKU)).alias("fallback_sku"))


# Amounts closer than this are equal: shares of a month total add up to the instalment only up to floating noise.
ALLOCATION_NOISE = 1e-6


def post_unallocated(deal_months: DataFrame, allocated: DataFrame, fallback: DataFrame) -> DataFrame:
    """The part of each deal month's instalment the sales base did not absorb, on the fallback SKU.

    A month gets a residual row when the instalment and the allocated sum differ at
    cents (half-even rounding), unless only floating noise sets them apart.
    """
    sums = allocated.groupBy("deal_key", "period").agg(F.sum("amount").alias("_alloc"))
    rows = deal_months.join(sums, ["deal_key", "period"], "left").join(fallback, "deal_key", "left")
    alloc = F.coalesce(F.col("_alloc"), F.lit(0.0))
    target = -F.col("instalment")
    rows = rows.filter((F.abs(target - alloc) >= ALLOCATION_NOISE) & (F.bround(target, 2) != F.bround(alloc, 2)))
    return rows.select(
        "deal_key", "plan_version", "period",
        deal_source_type(F.col("kind"), F.col("deal_id")).alias("source_type"),
        F.lit(True).alias("forecast"),
        F.coalesce(F.col("fallback_sku"), F.lit(DEFAULT_FALLBACK_SKU)).alias("sku"),
        "customer", F.lit("NonPromo").alias("promo"),
        _measure_of(F.col("kind")).alias("measure"), (target - alloc).alias("amount"),
    )


def deal_rejects(lump_deals: DataFrame, deal_marks: DataFrame) -> DataFrame:
    """Deals that cannot be allocated, one row per reason."""
    marked = deal_marks.select("deal_key").distinct().withColumn("_marked", F.lit(True))
    d = lump_deals.join(marked, "deal_key", "left")
    reasons = F.array(
        F.when(F.col("_marked").isNull(), F.lit("no scope")),
        F.when(F.col("divisor") == 0, F.lit("zero divisor")),
        F.when(F.col("to_period") < F.col("from_period"), F.lit("ends before start")),
    )
    return d.select("deal_key", "plan_version", F.explode(reasons).alias("reason")).filter(F.col("reason").isNotNull())


def postings_to_facts(postings: DataFrame, country: DataFrame) -> DataFrame:
    """Deal postings to sparse fact rows; listing-fee postings also fill the listing-fee memo line.

    ``country`` maps plan_version to the country the deal rows are booked in.
    """
    rows = postings.join(country, "plan_version", "left")
    cols = {m: F.when(F.col("measure") == m, F.col("amount")) for m in sorted(set(DEAL_MEASURES.values()))}
    cols["list_fee"] = F.when(F.col("measure") == DEAL_MEASURES["LF"], F.col("amount"))
    return rows.select(
        "country", "plan_version", "period", "source_type", "forecast", "sku", "customer", "promo",
        *[c.alias(n) for n, c in cols.items()],
    )


def copy_listing_fees(facts: DataFrame, versions: DataFrame) -> DataFrame:
    """On forecast listing-fee deal rows of the given versions, set list_fee to the allocated bonus amount."""
    flag = versions.select("plan_version", F.lit(True).alias("_in")).distinct()
    rows = facts.join(flag, "plan_version", "left")
    scope = (
        F.coalesce(F.col("_in"), F.lit(False))
        & F.coalesce(F.col("forecast"), F.lit(False))
        & F.coalesce(F.col("source_type").startswith("FDLF"), F.lit(False))
    )
    return rows.withColumn("list_fee", F.when(scope, M.z("ta_bdf_off_inv_tas")).otherwise(F.col("list_fee"))).drop(
        "_in"
    )
