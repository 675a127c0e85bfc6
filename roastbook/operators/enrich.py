"""Row-level enrichment of ledger facts: P&L subtotals, master-data attributes, units.

All joins here are many-to-one against master data that is unique on its key,
so they never add or lose fact rows; Spark picks a broadcast join while the
master side is small (adaptive execution measures it at run time) and a
sort-merge join with skew splitting beyond that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastbook.functions import measures as M

SKU_ATTRIBUTES = [
    "description", "sales_planning", "condition_level", "profit_center", "brand", "prdha2",
    "alternative_hierarchy",
]
CUSTOMER_ATTRIBUTES = ["customer_name", "planning_customer", "condition_customer"]


def pl_measures(facts: DataFrame) -> DataFrame:
    """Every fact row with its subtotals from gross sales down to EBIT."""
    names = ["gos", "nis", "trade_spend", "nos", "cogs", "gp", "ap", "wd", "osa", "ebit"]
    return M.with_subtotals(facts).select(
        "plan_version", "period", "source_type", "sku", "customer",
        *[M.staged(n).alias(n) for n in names], M.volume_tons().alias("volume_tons"),
    )


def sku_dimension(sku_master: DataFrame, attributes: list[str]) -> DataFrame:
    """Product attributes keyed by sku (the master is unique on sku)."""
    return sku_master.select("sku", *attributes)


def customer_dimension(customer_master: DataFrame, attributes: list[str]) -> DataFrame:
    return customer_master.select("customer", *attributes)


def with_sku_attributes(facts: DataFrame, sku_master: DataFrame, attributes: list[str]) -> DataFrame:
    """Left join of product attributes; unknown or null SKUs get null attributes."""
    return facts.join(sku_dimension(sku_master, attributes), "sku", "left")


def with_customer_attributes(facts: DataFrame, customer_master: DataFrame, attributes: list[str]) -> DataFrame:
    return facts.join(customer_dimension(customer_master, attributes), "customer", "left")


def enrich_facts(facts: DataFrame, sku_master: DataFrame, customer_master: DataFrame) -> DataFrame:
    """Fact rows with product and customer attributes; orphans survive with empty attributes."""
    out = with_sku_attributes(facts.select("plan_version", "period", "source_type", "sku", "customer",
                                           M.z("volume").alias("volume")), sku_master, SKU_ATTRIBUTES)
    out = with_customer_attributes(out, customer_master, CUSTOMER_ATTRIBUTES)
    return out.select(
        "plan_version", "period", "source_type", "sku", "customer", "volume", *SKU_ATTRIBUTES,
        *CUSTOMER_ATTRIBUTES,
    )


def classify_volume_type(sku_master: DataFrame) -> DataFrame:
    """``TonLtr`` for products measured in litres according to the master, else ``Ton``."""
    return sku_master.groupBy("sku").agg(
        F.when(F.max(F.coalesce(F.col("volume_type") == "TonLtr", F.lit(False))), "TonLtr")
        .otherwise("Ton")
        .alias("volume_type")
    )


def factor_product(volume: Column, factor: Column, divide: bool = False) -> Column:
    """volume x factor (or / factor); 0 when the factor is null or 0."""
    ok = factor.isNotNull() & (factor != 0)
    value = volume / factor if divide else volume * factor
    return F.when(ok, value).otherwise(F.lit(0.0))


def unit_columns(volume: Column) -> dict[str, Column]:
    """Pieces, drinks and discs from volume, given the master's factor columns in scope."""
    return {
        "pieces": factor_product(volume, F.col("weight_kg"), divide=True),
        "drinks": factor_product(volume, F.col("cups_per_kg")),
        "discs": factor_product(volume, F.col("discs_per_kg")),
    }


def with_units(rows: DataFrame, sku_master: DataFrame) -> DataFrame:
    """Rows with pieces, drinks and discs derived from volume by the product master."""
    factors = sku_master.select(
        F.col("sku").alias("_sku"), "weight_kg", "cups_per_kg", "discs_per_kg"
    )
    joined = rows.join(factors, rows.sku == factors._sku, "left")
    units = unit_columns(M.z("volume"))
    return joined.withColumns(units).drop("_sku", "weight_kg", "cups_per_kg", "discs_per_kg")


def convert_units(facts: DataFrame, sku_master: DataFrame, in_scope: Column) -> DataFrame:
    """Recompute pieces, drinks and discs on rows in scope; other rows keep their values.

    ``in_scope`` is a boolean expression over fact columns (null counts as out of scope).
    """
    factors = sku_master.select(F.col("sku").alias("_sku"), "weight_kg", "cups_per_kg", "discs_per_kg")
    flagged = facts.withColumn("_scope", F.coalesce(in_scope, F.lit(False)))
    joined = flagged.join(factors, flagged.sku == factors._sku, "left")
    units = unit_columns(M.z("volume"))
    updated = joined.withColumns({k: F.when(F.col("_scope"), v).otherwise(F.col(k)) for k, v in units.items()})
    return updated.drop("_sku", "weight_kg", "cups_per_kg", "discs_per_kg")
