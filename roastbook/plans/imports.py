"""Import jobs: every submitted workbook of a job, loaded into typed records.

Budget loads return long rows ``(keys..., measure, amount)``; :func:`to_facts`
turns them into sparse fact rows for writing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastbook.operators import enrich
from roastbook.schema import FACT_KEYS
from roastbook.sources import loaders
from roastbook.sources.tables import Tables


def to_facts(long: DataFrame) -> DataFrame:
    """Long budget rows to sparse fact rows: one measure column set per row."""
    measures = sorted(
        set(loaders.AP_LABELS.values()) | set(loaders.SGA_LABELS.values()) | set(loaders.LOGISTICS_SHEETS.values())
    )
    cols = [F.when(F.col("measure") == m, F.col("amount")).alias(m) for m in measures]
    keys = [c for c in FACT_KEYS if c in long.columns]
    return long.select(*keys, *cols)


def sales_volume_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer-by-category sales volume of the latest accepted workbook per version."""
    t = Tables(spark, data_dir)
    return loaders.load_sales_volume(t.sheet_cells, t.submissions, t.plan_versions)


def load_saved_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planner-edited splits per product, customer and forecast month."""
    t = Tables(spark, data_dir)
    return loaders.load_saved_splits(t.sheet_cells, t.submissions, t.plan_versions)


def volume_split_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edited split sheets to ``FCVolume`` forecast rows with volume type and units."""
    t = Tables(spark, data_dir)
    rows = loaders.load_forecast_volume(t.sheet_cells, t.submissions, t.plan_versions)
    return forecast_volume_facts(rows, t.sku_master)


def forecast_volume_facts(rows: DataFrame, sku_master: DataFrame) -> DataFrame:
    types = enrich.classify_volume_type(sku_master).withColumnRenamed("volume_type", "_vt")
    rows = rows.join(types, "sku", "left").withColumn("volume_type", F.coalesce("_vt", F.lit("Ton"))).drop("_vt")
    rows = enrich.with_units(rows, sku_master)
    return rows.select(
        "plan_version", "country", "period", "source_type", "forecast", "sku", "customer", "promo",
        "invoice_channel", "volume_type", "volume", "pieces", "drinks", "discs",
    )


def cost_input_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-kg cost rates and absolute cost adjustments per SKU and forecast month."""
    t = Tables(spark, data_dir)
    return loaders.load_cost_inputs(t.sheet_cells, t.submissions, t.plan_versions)


def rate_conditions_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """List prices per level and the six customer condition rates."""
    t = Tables(spark, data_dir)
    return loaders.load_rate_conditions(t.sheet_cells, t.submissions, t.plan_versions)


def ap_budget_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """A&P budget sheets as negated forecast amounts, one measure per label."""
    t = Tables(spark, data_dir)
    return loaders.load_budget(t.sheet_cells, t.submissions, t.plan_versions, "ap_budget")


def ap_actuals_forecast_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """A&P actuals-and-forecast sheets; months before the forecast start post as actuals."""
    t = Tables(spark, data_dir)
    return loaders.load_budget(t.sheet_cells, t.submissions, t.plan_versions, "ap_actuals_forecast")


def logistics_budget_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution and warehousing budgets, each sheet read up to its Total row."""
    t = Tables(spark, data_dir)
    return loaders.load_budget(t.sheet_cells, t.submissions, t.plan_versions, "logistics_budget")


def sga_budget_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overhead budget lines posted to the workbook's planning SKU and customer."""
    t = Tables(spark, data_dir)
    return loaders.load_budget(t.sheet_cells, t.submissions, t.plan_versions, "sga_budget")


def stage_annual_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual-plan cells staged one row per non-zero measure value."""
    t = Tables(spark, data_dir)
    return loaders.stage_annual_plan(t.sheet_cells, t.submissions, t.plan_versions)


def annual_plan_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged annual-plan cells consolidated into signed GP AOP17 fact rows."""
    t = Tables(spark, data_dir)
    return loaders.consolidate_annual_plan(loaders.stage_annual_plan(t.sheet_cells, t.submissions, t.plan_versions))


def deal_sheet_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal sheets transposed into deal records with the pricing levels each covers."""
    t = Tables(spark, data_dir)
    return loaders.load_deals(t.sheet_cells, t.submissions, t.plan_versions)
