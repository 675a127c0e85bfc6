"""Versions set against each other: the full P&L report, the net sales bridge and forecast accuracy.

Each comparison sums the ledger once per product (and customer) with all sides next to each other, and joins master data
on those sums. What a side lacks counts as 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastbook.functions import measures as M
from roastbook.operators.reports import ROLES, WATERFALL, _restrict

REPORT_LINES = ["volume", *WATERFALL]
SPANS = ["ytd", "ytg", "fy"]


def _line(name: str) -> Column:
    return M.z("volume") if name == "volume" else M.staged(name)


def customer_pl_report(
    facts: DataFrame, sku_master: DataFrame, customer_master: DataFrame, country: str, plan: str, refs: tuple[str, str, str],
    as_of_period: int, profit_centers=None, condition_customers=None,
) -> DataFrame:
    """Every P&L line by condition customer and profit centre: plan, three references and the variance to each.

    Each line is given year to date (months up to that of ``as_of_period``), to go and for the full year. The restrictions
    are lists, of which an empty one means all, or one-column frames; a missing attribute never matches one. One version
    may fill several roles.
    """
    versions = [plan, *refs]
    to_date = (F.col("period") % 100 <= as_of_period % 100).alias("to_date")
    scoped = facts.filter((F.col("country") == country) & F.col("plan_version").isin(versions))
    sums = M.with_subtotals(scoped).groupBy("plan_version", "sku", "customer", to_date).agg(*[F.sum(_line(n)).alias(n) for n in REPORT_LINES])
    rows = sums.join(sku_master.select("sku", "profit_center"), "sku", "left").join(
        customer_master.select("customer", "condition_customer"), "customer", "left"
    )
    rows = _restrict(_restrict(rows, "profit_center", profit_centers), "condition_customer", condition_customers)
    # From here on there are only a few rows for each customer and profit centre.
    keys = ["condition_customer", "profit_center"]
    small = rows.groupBy(*keys, "plan_version", "to_date").agg(*[F.sum(n).alias(n) for n in REPORT_LINES])
    lines = F.array(*[F.struct(F.lit(n).alias("line"), F.col(n).alias("amount")) for n in REPORT_LINES])

    def total(version: str, ytd: bool) -> Column:
        return F.sum(F.when((F.col("plan_version") == version) & (F.col("to_date") == ytd), F.col("amount")).otherwise(0.0))

    halves = [total(version, ytd).alias(f"{role}_{span}") for role, version in zip(ROLES, versions) for span, ytd in (("ytd", True), ("ytg", False))]
    wide = small.select(*keys, "plan_version", "to_date", F.inline(lines)).groupBy(*keys, "line").agg(*halves)

    def amounts(span: str) -> Column:
        parts = ["ytd", "ytg"] if span == "fy" else [span]
        values = [sum(F.col(f"{role}_{part}") for part in parts) for role in ROLES]
        variances = [(values[0] - v).alias(f"var{k}") for k, v in enumerate(values[1:], start=1)]
        return F.struct(F.lit(span).alias("span"), *[v.alias(r) for r, v in zip(ROLES, values)], *variances)

    return wide.select(*keys, "line", F.inline(F.array(*[amounts(s) for s in SPANS])))


def net_sales_bridge(facts: DataFrame, sku_master: DataFrame, country: str, plan: str, reference: str) -> DataFrame:
    """What makes up the net sales difference of two versions, per profit centre; the four effects add up to it exactly.

    Products sold in both versions differ by volume (at the average reference price), by mix (towards dearer or cheaper
    products) and by price. All others, also those whose volume is not above 0 in both, make up the assortment effect.
    """
    scoped = facts.filter((F.col("country") == country) & F.col("plan_version").isin(plan, reference))

    def side(version: str, value: Column) -> Column:
        return F.sum(F.when(F.col("plan_version") == version, value).otherwise(0.0))

    skus = M.with_subtotals(scoped).groupBy("sku").agg(
        F.round(side(plan, M.z("volume")), 3).alias("vp"), F.round(side(reference, M.z("volume")), 3).alias("vr"),
        side(plan, M.staged("nos")).alias("sp"), side(reference, M.staged("nos")).alias("sr"),
    )
    both = (F.col("vp") > 0) & (F.col("vr") > 0)

    def over_both(value: Column) -> Column:
        return F.sum(F.when(both, value).otherwise(0.0))

    price = F.col("sr") / F.col("vr")
    sums = skus.join(sku_master.select("sku", "profit_center"), "sku", "left").groupBy("profit_center").agg(
        F.sum("sr").alias("ref_nos"), F.sum("sp").alias("plan_nos"),
        *[over_both(F.col(c)).alias(f"_{c}") for c in ("vp", "vr", "sr")],
        over_both((F.col("vp") - F.col("vr")) * price).alias("_at_own_price"),
        over_both(F.col("sp") - F.col("vp") * price).alias("price_effect"),
        F.sum(F.when(both, 0.0).otherwise(F.col("sp") - F.col("sr"))).alias("assortment_effect"),
    )
    volume = F.when(F.col("_vr") > 0, (F.col("_vp") - F.col("_vr")) * F.col("_sr") / F.col("_vr")).otherwise(0.0)
    return sums.select(
        "profit_center", "ref_nos", "plan_nos", volume.alias("volume_effect"), (F.col("_at_own_price") - volume).alias("mix_effect"),
        "price_effect", "assortment_effect",
    )


def forecast_accuracy(facts: DataFrame, sku_master: DataFrame, actuals: str = "ACTUALS") -> DataFrame:
    """How far each version's forecast volume was from the actual volume, by country, month and product category.

    Errors are taken per product and customer, so that too much for one customer doesn't make up for too little for
    another. A month counts once both forecast and actuals have rows in it; then also volume that nobody forecast counts.
    """
    keys = ["country", "period", "sku", "customer"]
    actual = facts.filter((F.col("plan_version") == actuals) & (F.col("forecast") == F.lit(False)))
    actual = actual.groupBy(*keys).agg(F.round(F.sum(M.z("volume")), 3).alias("a"))
    planned = facts.filter((F.col("plan_version") != actuals) & F.col("forecast"))
    planned = planned.groupBy("plan_version", *keys).agg(F.round(F.sum(M.z("volume")), 3).alias("f"))
    # One row for each month and version: a frame of control-table size, whatever the ledger holds.
    months = planned.select("plan_version", "country", "period").distinct()
    closed = actual.select("country", "period").distinct()
    sides = planned.join(closed, ["country", "period"], "left_semi").withColumn("a", F.lit(0.0)).unionByName(
        actual.join(months, ["country", "period"]).withColumn("f", F.lit(0.0))
    )
    rows = sides.groupBy("plan_version", *keys).agg(F.sum("f").alias("f"), F.sum("a").alias("a"))
    category = F.coalesce("sales_planning", F.lit("NA")).alias("category")
    sums = rows.join(sku_master.select("sku", "sales_planning"), "sku", "left").groupBy("plan_version", "country", "period", category).agg(
        F.sum("f").alias("forecast_volume"), F.sum("a").alias("actual_volume"), F.sum(F.col("f") - F.col("a")).alias("bias"),
        F.sum(F.abs(F.col("f") - F.col("a"))).alias("abs_error"), F.sum(F.abs("a")).alias("_size"),
    )
    return sums.withColumn("error_share", F.when(F.col("_size") != 0, F.col("abs_error") / F.col("_size"))).drop("_size")
