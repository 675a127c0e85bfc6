"""Forecast pricing: the gross-to-net waterfall on every forecast fact row of a version.

Twelve separate update passes become one scan of the facts and three left
joins (product level, list price, customer conditions). Rate tables are first
reduced to one row per key; a key that occurs more than once is treated as
missing (rate 0) rather than multiplying fact rows, and is reported by
:func:`roastbook.operators.quality.duplicate_rate_keys`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastbook.functions import measures as M

CONDITION_KINDS = ["ppp", "promo_share", "tpr_on", "tpr_off", "bonus", "cash_discount"]
PRICED_COLUMNS = ["fap1", "lpa", "discount1_eur", "discount4_eur", "term_of_payment", "discount2_perc_nis"]


def unique_rate(df: DataFrame, keys: list[str], value: str, alias: str) -> DataFrame:
    """One row per key; the value when the key occurs once, else 0."""
    return df.groupBy(*keys).agg(
        F.when(F.count(F.lit(1)) == 1, F.max(value)).otherwise(F.lit(0.0)).alias(alias)
    )


def list_price_lookup(price_lists: DataFrame) -> DataFrame:
    return unique_rate(price_lists, ["plan_version", "period", "condition_level"], "price_per_piece", "price")


def condition_lookup(trade_terms: DataFrame) -> DataFrame:
    """Customer conditions pivoted to one column per kind, keyed by (version, period, customer, level).

    One aggregation: per kind, the rate when the key occurs once for that kind, 0
    when it occurs more than once, null when it does not occur.
    """
    keys = ["plan_version", "period", "customer", "condition_level"]
    aggs = []
    for k in CONDITION_KINDS:
        is_k = F.col("kind") == k
        n = F.count(F.when(is_k, F.lit(1)))
        aggs.append(F.when(n == 1, F.max(F.when(is_k, F.col("rate")))).when(n > 1, F.lit(0.0)).alias(k))
    return trade_terms.groupBy(*keys).agg(*aggs)


def priced_rows(
    facts: DataFrame,
    sku_master: DataFrame,
    price_lists: DataFrame,
    trade_terms: DataFrame,
) -> DataFrame:
    """Fact rows joined to their product level, list price and conditions, with the six priced columns."""
    levels = sku_master.select(F.col("sku").alias("_sku"), F.col("condition_level").alias("_level"))
    rows = facts.join(levels, facts.sku == levels._sku, "left").drop("_sku")
    prices = list_price_lookup(price_lists).withColumnRenamed("condition_level", "_level")
    rows = rows.join(prices, ["plan_version", "period", "_level"], "left")
    conds = condition_lookup(trade_terms).withColumnRenamed("condition_level", "_level")
    rows = rows.join(conds, ["plan_version", "period", "customer", "_level"], "left")

    def r(name):
        return F.coalesce(F.col(name), F.lit(0.0))

    pieces = M.z("pieces")
    fap1 = pieces * r("price")
    lpa = -pieces * r("ppp")
    d1 = -pieces * r("promo_share") * r("tpr_on")
    d4 = -pieces * r("promo_share") * r("tpr_off")
    nis0 = fap1 + lpa + d1
    return rows.withColumns(
        {
            "_fap1": fap1,
            "_lpa": lpa,
            "_discount1_eur": d1,
            "_discount4_eur": d4,
            "_term_of_payment": -nis0 * r("cash_discount"),
            "_discount2_perc_nis": -nis0 * r("bonus"),
        }
    )


def forecast_pricing(
    facts: DataFrame,
    sku_master: DataFrame,
    price_lists: DataFrame,
    trade_terms: DataFrame,
    versions: DataFrame,
) -> DataFrame:
    """Priced forecast rows of the versions in ``versions`` (a frame with a plan_version column)."""
    scoped = facts.filter(F.col("forecast")).join(versions.select("plan_version").distinct(), "plan_version",
                                                  "left_semi")
    rows = priced_rows(scoped, sku_master, price_lists, trade_terms)
    return rows.select(
        "country", "period", "source_type", "sku", "customer", "promo", "invoice_channel",
        M.z("pieces").alias("pieces"),
        *[F.col(f"_{c}").alias(c) for c in PRICED_COLUMNS],
    )


def apply_pricing(
    facts: DataFrame,
    sku_master: DataFrame,
    price_lists: DataFrame,
    trade_terms: DataFrame,
    versions: DataFrame,
) -> DataFrame:
    """The whole fact table with the priced columns replaced on forecast rows of the given versions."""
    flag = versions.select("plan_version", F.lit(True).alias("_in")).distinct()
    rows = facts.join(flag, "plan_version", "left")
    scope = F.coalesce(F.col("_in"), F.lit(False)) & F.coalesce(F.col("forecast"), F.lit(False))
    priced = priced_rows(rows, sku_master, price_lists, trade_terms)
    out = priced.withColumns({c: F.when(scope, F.col(f"_{c}")).otherwise(F.col(c)) for c in PRICED_COLUMNS})
    return out.select(*facts.columns)
