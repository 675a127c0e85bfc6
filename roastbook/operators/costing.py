"""Forecast costing: per-kg cost rates applied to forecast volume, plus absolute adjustments.

The four per-kg line types are pivoted once into one row per (version, period,
sku), so costing is one left join instead of four update passes. Absolute
adjustments are posted as new ``Cost ADJ abs`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastbook.functions import measures as M

# Per-kg cost sheets and the fact column each one costs (amount = -volume x rate).
PER_KG_LINES = {
    "EcoTax € kg": "ecotax",
    "MB € kg ex display-costs": "mb",
    "Display € kg": "display_costs",
    "cost ADJ € kg": "mb_adjustments",
}
ABSOLUTE_LINE = "cost ADJ abs"
# Source type of the fact rows that post absolute adjustments.
ABSOLUTE_SOURCE = "Cost ADJ abs"
COSTED_COLUMNS = list(PER_KG_LINES.values())


def per_kg_lookup(cost_rates: DataFrame) -> DataFrame:
    """One row per (version, period, sku) with a rate column per line type; duplicate keys give 0."""
    keys = ["plan_version", "period", "sku"]
    aggs = []
    for line, col in PER_KG_LINES.items():
        is_line = F.col("line_type") == line
        n = F.count(F.when(is_line, F.lit(1)))
        aggs.append(F.when(n == 1, F.max(F.when(is_line, F.col("amount")))).when(n > 1, F.lit(0.0)).alias(f"_r_{col}"))
    return cost_rates.filter(F.col("line_type") != ABSOLUTE_LINE).groupBy(*keys).agg(*aggs)


def costed_rows(facts: DataFrame, cost_rates: DataFrame) -> DataFrame:
    rows = facts.join(per_kg_lookup(cost_rates), ["plan_version", "period", "sku"], "left")
    vol = M.z("volume")
    return rows.withColumns(
        {f"_{col}": -vol * F.coalesce(F.col(f"_r_{col}"), F.lit(0.0)) for col in COSTED_COLUMNS}
    )


def absolute_adjustments(cost_rates: DataFrame, runs: DataFrame) -> DataFrame:
    """New ``Cost ADJ abs`` forecast rows; ``runs`` carries (plan_version, country)."""
    return cost_rates.filter(F.col("line_type") == ABSOLUTE_LINE).join(runs, "plan_version").select(
        "country", "plan_version", "period", F.lit(ABSOLUTE_SOURCE).alias("source_type"),
        F.lit(True).alias("forecast"), "sku", "customer", (-F.col("amount")).alias("mb_adjustments"),
    )


def forecast_costing(facts: DataFrame, cost_rates: DataFrame, runs: DataFrame) -> DataFrame:
    """Costed forecast rows of each run's version plus the run's absolute adjustment rows.

    ``runs`` has one row per costing run: (plan_version, country).
    """
    versions = runs.select("plan_version").distinct()
    scoped = facts.filter(F.col("forecast") & (F.col("source_type") != ABSOLUTE_SOURCE)).join(
        versions, "plan_version", "left_semi"
    )
    part1 = costed_rows(scoped, cost_rates).select(
        "country", "period", "source_type", "sku", "customer", M.z("volume").alias("volume"),
        *[F.col(f"_{c}").alias(c) for c in COSTED_COLUMNS],
    )
    part2 = absolute_adjustments(cost_rates, runs).select(
        "country", "period", "source_type", "sku", "customer",
        F.lit(0.0).alias("volume"), F.lit(0.0).alias("ecotax"), F.lit(0.0).alias("mb"),
        F.lit(0.0).alias("display_costs"), "mb_adjustments",
    )
    return part1.unionByName(part2)


def apply_per_kg_costs(facts: DataFrame, cost_rates: DataFrame) -> DataFrame:
    """``facts`` with the four per-kg costs set on forecast rows; other rows keep theirs."""
    costed = costed_rows(facts, cost_rates)
    scope = F.coalesce(F.col("forecast"), F.lit(False))
    return costed.withColumns({c: F.when(scope, F.col(f"_{c}")).otherwise(F.col(c)) for c in COSTED_COLUMNS}).select(*facts.columns)


def apply_costing(facts: DataFrame, cost_rates: DataFrame, runs: DataFrame) -> DataFrame:
    """The whole fact table costed: forecast rows of each run's version get the four per-kg
    costs, earlier ``Cost ADJ abs`` forecast rows of those versions are replaced by new ones."""
    flag = runs.select("plan_version", F.lit(True).alias("_in")).distinct()
    rows = facts.join(flag, "plan_version", "left")
    in_version = F.coalesce(F.col("_in"), F.lit(False))
    forecast = F.coalesce(F.col("forecast"), F.lit(False))
    is_abs = F.coalesce(F.col("source_type") == ABSOLUTE_SOURCE, F.lit(False))
    kept = rows.filter(~(in_version & forecast & is_abs))
    costed = costed_rows(kept, cost_rates)
    scope = in_version & forecast
    out = costed.withColumns({c: F.when(scope, F.col(f"_{c}")).otherwise(F.col(c)) for c in COSTED_COLUMNS})
    out = out.select(*facts.columns)
    new_rows = absolute_adjustments(cost_rates, runs)
    return out.unionByName(new_rows, allowMissingColumns=True)
