"""Master-data checks: gaps that would silently zero a forecast.

Each check is an anti or left join against the product master followed by a
grouped sum; a group is reported only when its summed volume is non-zero, so
rows that net out do not raise noise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastbook.functions import measures as M

ERROR_DUPLICATE_ACTIVE = "Alternative SKU has more than one active SKU"
ERROR_MISSING_SKU = "SKU is missing"
ERROR_MISSING_WEIGHT = "Missing Weight In KG"
ERROR_MISSING_LEVEL = "Missing SalesConditionLevel"
ERROR_MISSING_PRICE = "Missing FAP"


def check_duplicate_active_sku(sku_master: DataFrame, plan_versions: DataFrame) -> DataFrame:
    """Alternative codes with more than one active product, listed once per plan version.

    The product master is not versioned, so each finding repeats for every row of
    the plan-version control table: the version names are one scalar subquery (an
    array over that fixed-size table) exploded beside each finding, not a join.
    """
    dup = (
        sku_master.filter(F.col("alternative_sku").isNotNull() & F.coalesce(F.col("active"), F.lit(False)))
        .groupBy("alternative_sku")
        .agg(F.count(F.lit(1)).alias("active_count"))
        .filter(F.col("active_count") > 1)
    )
    versions = plan_versions.select(F.collect_list("plan_version")).scalar()
    return dup.select(F.explode(versions).alias("plan_version"), "alternative_sku", "active_count")


def _known_skus(sku_master: DataFrame, *cols: str) -> DataFrame:
    return sku_master.select(F.col("sku").alias("_msku"), F.lit(True).alias("_known"), *cols)


def check_missing_sku(facts: DataFrame, sku_master: DataFrame) -> DataFrame:
    """(version, sku) booked in the facts but unknown to the product master."""
    rows = facts.join(sku_master.select("sku"), "sku", "left_anti")
    return (
        rows.groupBy("plan_version", "sku")
        .agg(F.sum(M.z("volume")).alias("volume"), F.count(F.lit(1)).alias("rows"))
        .filter(F.col("volume") != 0)
    )


def _forecast_gap(facts: DataFrame, sku_master: DataFrame, attr: str, missing) -> DataFrame:
    known = _known_skus(sku_master, attr)
    rows = facts.filter(F.col("forecast")).join(known, F.col("sku") == F.col("_msku"), "left")
    rows = rows.filter(F.col("_known").isNull() | missing(F.col(attr)))
    return (
        rows.groupBy("plan_version", "sku")
        .agg(F.max(F.coalesce(F.col("_known"), F.lit(False))).alias("known"), F.sum(M.z("volume")).alias("volume"))
        .filter(F.col("volume") != 0)
    )


def check_missing_weight(facts: DataFrame, sku_master: DataFrame) -> DataFrame:
    """Forecast products that cannot be converted to pieces: unknown, or no weight."""
    return _forecast_gap(facts, sku_master, "weight_kg", lambda w: w.isNull() | (w == 0))


def check_missing_condition_level(facts: DataFrame, sku_master: DataFrame) -> DataFrame:
    """Forecast products that cannot be priced: unknown, or no pricing level."""
    return _forecast_gap(facts, sku_master, "condition_level", lambda c: c.isNull())


def check_missing_price(facts: DataFrame, sku_master: DataFrame, price_lists: DataFrame) -> DataFrame:
    """Known forecast products and months with no list price for their level in the version."""
    rows = facts.filter(F.col("forecast")).join(sku_master.select("sku", "condition_level"), "sku")
    priced = price_lists.select("plan_version", "period", "condition_level").distinct()
    rows = rows.join(priced, ["plan_version", "period", "condition_level"], "left_anti")
    out = (
        rows.groupBy("plan_version", "sku", "period")
        .agg(F.sum(M.z("volume")).alias("volume"))
        .filter(F.col("volume") != 0)
    )
    return out.select(
        "plan_version", "sku", "period",
        F.concat(F.col("sku"), F.lit(" | "), F.col("period").cast("string")).alias("error_object"), "volume",
    )


def consistency_report(
    facts: DataFrame, sku_master: DataFrame, price_lists: DataFrame, plan_versions: DataFrame
) -> DataFrame:
    """All five checks stacked as (plan_version, error_object, error_type), without repeats."""
    parts = [
        check_duplicate_active_sku(sku_master, plan_versions).select(
            "plan_version", F.col("alternative_sku").alias("error_object"), F.lit(ERROR_DUPLICATE_ACTIVE).alias("error_type")
        ),
        check_missing_sku(facts, sku_master).select(
            "plan_version", F.col("sku").alias("error_object"), F.lit(ERROR_MISSING_SKU).alias("error_type")
        ),
        check_missing_weight(facts, sku_master).select(
            "plan_version", F.col("sku").alias("error_object"), F.lit(ERROR_MISSING_WEIGHT).alias("error_type")
        ),
        check_missing_condition_level(facts, sku_master).select(
            "plan_version", F.col("sku").alias("error_object"), F.lit(ERROR_MISSING_LEVEL).alias("error_type")
        ),
        check_missing_price(facts, sku_master, price_lists).select(
            "plan_version", "error_object", F.lit(ERROR_MISSING_PRICE).alias("error_type")
        ),
    ]
    return reduce(DataFrame.unionByName, parts).distinct()


def duplicate_rate_keys(price_lists: DataFrame, trade_terms: DataFrame, cost_rates: DataFrame) -> DataFrame:
    """Rate keys that occur more than once, with how many distinct values they carry."""
    def dups(df, source, parts, value):
        return (
            df.groupBy("plan_version", "period", *parts)
            .agg(F.count(F.lit(1)).alias("occurrences"), F.countDistinct(value).alias("distinct_values"))
            .filter(F.col("occurrences") > 1)
            .select(
                F.lit(source).alias("source"), "plan_version", "period",
                F.concat_ws("|", *parts).alias("key_text"), "occurrences", "distinct_values",
            )
        )

    return reduce(
        DataFrame.unionByName,
        [
            dups(price_lists, "price_lists", ["condition_level"], "price_per_piece"),
            dups(trade_terms, "trade_terms", ["customer", "condition_level", "kind"], "rate"),
            dups(cost_rates.filter(F.col("line_type") != "cost ADJ abs"), "cost_rates", ["sku", "line_type"], "amount"),
        ],
    )
