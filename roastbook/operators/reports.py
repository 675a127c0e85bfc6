"""P&L reporting: the P&L base, customer-category P&L, period splits and scenario comparison.

Reports aggregate first and join master data once on the (much smaller)
aggregate, instead of joining every fact row to the dimensions. Sums use
map-side partial aggregation, so a customer or product that holds a large part
of the ledger does not concentrate work in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastbook.functions import measures as M
from roastbook.operators.ranking import global_row_number, row_number_within

PL_BASE_KEYS = [
    "plan_version", "period", "source_type", "forecast", "sku", "volume_type", "customer", "promo", "invoice_channel",
]


def pl_base(facts: DataFrame, sku_master: DataFrame, customer_master: DataFrame) -> DataFrame:
    """Key measures summed per fact key combination, then product and customer attributes."""
    sums = M.with_subtotals(facts).groupBy(*PL_BASE_KEYS).agg(
        F.sum(M.z("volume")).alias("volume"),
        F.sum(M.z("pieces")).alias("pieces"),
        *[F.sum(M.staged(n)).alias(n) for n in ["gos", "nis", "nos", "cogs", "gp", "ebit"]],
        F.sum(M.z("list_fee")).alias("list_fee"),
    )
    out = sums.join(sku_master.select("sku", "profit_center", "sales_planning", "condition_level"), "sku", "left")
    out = out.join(customer_master.select("customer", "customer_name", "planning_customer"), "customer", "left")
    return out.select(
        *PL_BASE_KEYS, "profit_center", "sales_planning", "condition_level", "customer_name", "planning_customer",
        "volume", "pieces", "gos", "nis", "nos", "cogs", "gp", "ebit", "list_fee",
    )


WATERFALL = ["gos", "nis", "trade_spend", "nos", "cogs", "gp", "ap", "wd", "osa", "ebit"]


def pl_waterfall(facts: DataFrame) -> DataFrame:
    """The whole P&L waterfall per version, country and month, actual and forecast apart.

    One aggregation over the ledger (partial sums map-side), with volume in tons and
    the two memo lines alongside, so a month's report is one row per version.
    """
    return M.with_subtotals(facts).groupBy("plan_version", "country", "period", "forecast").agg(
        F.sum(M.z("volume")).alias("volume"),
        F.sum(M.volume_tons()).alias("volume_tons"),
        *[F.sum(M.staged(n)).alias(n) for n in WATERFALL],
        F.sum(M.z("list_fee")).alias("list_fee"),
        F.sum(M.z("special_occasion")).alias("special_occasion"),
        F.count(F.lit(1)).alias("rows"),
    )


CATEGORY_KEYS = ["condition_customer", "profit_center", "brand", "prdha2", "alternative_hierarchy", "sales_planning"]
CATEGORY_MEASURES = ["gos", "nis", "nos", "gp", "ebit"]


def customer_category_pl(facts: DataFrame, sku_master: DataFrame, customer_master: DataFrame) -> DataFrame:
    """P&L by condition customer and product grouping per version, country and month."""
    pre = M.with_subtotals(facts).groupBy("plan_version", "country", "period", "sku", "customer").agg(
        F.sum(M.z("volume")).alias("volume"), *[F.sum(M.staged(n)).alias(n) for n in CATEGORY_MEASURES]
    )
    pre = pre.join(
        sku_master.select("sku", "profit_center", "brand", "prdha2", "alternative_hierarchy", "sales_planning"),
        "sku", "left",
    ).join(customer_master.select("customer", "condition_customer"), "customer", "left")
    keys = ["plan_version", "country", "period"] + CATEGORY_KEYS
    return pre.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in ["volume"] + CATEGORY_MEASURES]
    )


def ytd_ytg(facts: DataFrame, sku_master: DataFrame, as_of_period: int, country: str,
            measures: tuple[str, ...] = ("nos", "ebit")) -> DataFrame:
    """Year to date, year to go and full year per version and profit centre at a cut-off month.

    Months are compared by month number, so versions of other years align.
    """
    cut = as_of_period % 100
    month = F.col("period") % 100
    pre = M.with_subtotals(facts.filter(F.col("country") == country)).groupBy(
        "plan_version", "sku", month.alias("month")
    ).agg(*[F.sum(M.staged(m)).alias(m) for m in measures])
    pre = pre.join(sku_master.select("sku", "profit_center"), "sku", "left")
    aggs = []
    for m in measures:
        aggs += [
            F.sum(F.when(F.col("month") <= cut, F.col(m)).otherwise(F.lit(0.0))).alias(f"ytd_{m}"),
            F.sum(F.when(F.col("month") > cut, F.col(m)).otherwise(F.lit(0.0))).alias(f"ytg_{m}"),
            F.sum(F.col(m)).alias(f"fy_{m}"),
        ]
    return pre.groupBy("plan_version", "profit_center").agg(*aggs)


ROLES = ["plan", "ref1", "ref2", "ref3"]


def compare_scenarios(facts: DataFrame, sku_master: DataFrame, country: str, plan: str,
                      refs: tuple[str, str, str], measure: str = "ebit") -> DataFrame:
    """A plan version against three reference versions per profit centre, with variances.

    One version may fill several roles: facts join a (role, version) table, so a
    version's rows count once per role it fills.
    """
    spark = facts.sparkSession
    roles = spark.createDataFrame(list(zip(ROLES, [plan, *refs])), "role string, plan_version string")
    scoped = facts.filter(F.col("country") == country).join(
        F.broadcast(roles.select("plan_version").distinct()), "plan_version", "left_semi"
    )
    pre = M.with_subtotals(scoped).groupBy("plan_version", "sku").agg(F.sum(M.staged(measure)).alias("_m"))
    rows = pre.join(F.broadcast(roles), "plan_version").join(sku_master.select("sku", "profit_center"), "sku", "left")
    wide = rows.groupBy("profit_center").pivot("role", ROLES).agg(F.sum("_m"))
    cols = {r: F.coalesce(F.col(r), F.lit(0.0)) for r in ROLES}
    return wide.select(
        "profit_center",
        *[cols[r].alias(f"{r}_{measure}") for r in ROLES],
        *[(cols["plan"] - cols[f"ref{i}"]).alias(f"var{i}") for i in (1, 2, 3)],
    )


def _restrict(rows: DataFrame, col: str, allowed) -> DataFrame:
    """Keep rows whose ``col`` is in ``allowed``: a list (empty means all) or a one-column frame."""
    if allowed is None:
        return rows
    if isinstance(allowed, DataFrame):
        keys = allowed.select(F.col(allowed.columns[0]).alias(col)).distinct()
        return rows.join(keys, col, "left_semi")
    if len(allowed) == 0:
        return rows
    return rows.filter(F.col(col).isin(list(allowed)))


def filter_report(facts: DataFrame, sku_master: DataFrame, customer_master: DataFrame, version: str, country: str,
                  profit_centers=None, condition_customers=None) -> DataFrame:
    """Fact rows of one version and country, optionally restricted to profit centres and condition customers.

    The restrictions are lists (an empty list means all) or one-column frames of
    allowed values; a null attribute never matches a restriction.
    """
    rows = facts.filter((F.col("plan_version") == version) & (F.col("country") == country))
    rows = rows.join(sku_master.select("sku", "profit_center"), "sku", "left").join(
        customer_master.select("customer", "condition_customer"), "customer", "left"
    )
    rows = _restrict(rows, "profit_center", profit_centers)
    rows = _restrict(rows, "condition_customer", condition_customers)
    return rows.select("period", "sku", "customer", "profit_center", "condition_customer",
                       M.z("volume").alias("volume"))


# Report filter dimensions: name -> (master table, column).
DIMENSIONS = {
    "condition_customer": "customer_master",
    "brand": "sku_master",
    "profit_center": "sku_master",
    "prdha2": "sku_master",
    "alternative_hierarchy": "sku_master",
}


def dimension_members(sku_master: DataFrame, customer_master: DataFrame) -> DataFrame:
    """Sorted distinct members of each report filter dimension, ranked within the dimension."""
    sources = {"sku_master": sku_master, "customer_master": customer_master}
    parts = [
        sources[table].select(F.lit(dim).alias("dimension"), F.col(dim).alias("member"))
        for dim, table in DIMENSIONS.items()
    ]
    members = reduce(DataFrame.unionByName, parts).filter(F.col("member").isNotNull()).distinct()
    return row_number_within(members, ["dimension"], [F.col("member").asc()])


def product_hierarchy_paths(sku_master: DataFrame) -> DataFrame:
    """Distinct complete (profit centre, level 2, alternative hierarchy) paths, ranked."""
    cols = ["profit_center", "prdha2", "alternative_hierarchy"]
    paths = sku_master.select(*cols).dropna().distinct()
    return global_row_number(paths, [F.col(c).asc() for c in cols])
