"""Data-quality jobs: master-data gaps, duplicate rate keys, rejected inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roastbook.operators import deals, quality
from roastbook.sources import loaders
from roastbook.sources.submissions import validate_submissions
from roastbook.sources.tables import Tables


def check_duplicate_active_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alternative product codes that more than one active product points to, once per plan version."""
    t = Tables(spark, data_dir)
    return quality.check_duplicate_active_sku(t.sku_master, t.plan_versions)


def check_missing_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products booked in a version that the product master does not know, with their volume and row count."""
    t = Tables(spark, data_dir)
    return quality.check_missing_sku(t.plan_facts, t.sku_master)


def check_missing_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast products that cannot be converted to pieces: unknown, or no weight."""
    t = Tables(spark, data_dir)
    return quality.check_missing_weight(t.plan_facts, t.sku_master)


def check_missing_condition_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast products that cannot be priced: unknown, or no pricing level."""
    t = Tables(spark, data_dir)
    return quality.check_missing_condition_level(t.plan_facts, t.sku_master)


def check_missing_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known forecast products and months without a list price for their level."""
    t = Tables(spark, data_dir)
    return quality.check_missing_price(t.plan_facts, t.sku_master, t.price_lists)


def consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """All master-data checks stacked as (version, object, error type)."""
    t = Tables(spark, data_dir)
    return quality.consistency_report(t.plan_facts, t.sku_master, t.price_lists, t.plan_versions)


def duplicate_rate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate keys that occur more than once in prices, trade terms or per-kg cost rates."""
    t = Tables(spark, data_dir)
    return quality.duplicate_rate_keys(t.price_lists, t.trade_terms, t.cost_rates)


def import_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget sheet rows whose label or measure name has no target column."""
    t = Tables(spark, data_dir)
    return loaders.budget_rejects(t.sheet_cells, t.submissions, t.plan_versions)


def deal_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored deals that cannot be allocated: no marked level, zero divisor, or an end before the start."""
    t = Tables(spark, data_dir)
    return deals.deal_rejects(t.lump_deals, t.deal_marks)


def extract_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger extract lines with an unknown invoice label or product."""
    t = Tables(spark, data_dir)
    return loaders.extract_rejects(t.sheet_cells, t.submissions, t.sku_master)


def submission_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every submitted workbook with the first reason it is rejected, or accepted."""
    t = Tables(spark, data_dir)
    return validate_submissions(t.submissions, t.plan_versions, t.sheet_cells)


def split_sheet_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of accepted split sheets whose product label has no ``SKU |`` separator (not loaded)."""
    t = Tables(spark, data_dir)
    return loaders.split_sheet_rejects(t.sheet_cells, t.submissions, t.plan_versions)


def deal_sheet_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal columns of accepted deal sheets that cannot be allocated: no marked level, no or a zero divisor."""
    t = Tables(spark, data_dir)
    return loaders.deal_sheet_rejects(t.sheet_cells, t.submissions, t.plan_versions)
