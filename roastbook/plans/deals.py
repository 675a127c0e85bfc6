"""Lump-sum deal jobs over all stored deals, each against its own plan version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roastbook.operators import deals
from roastbook.plans import runs as R
from roastbook.sources.store import cut_lineage
from roastbook.sources.tables import Tables


def _months(t: Tables) -> DataFrame:
    return deals.expand_deal_periods(t.lump_deals, t.plan_versions)


def expand_deal_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored deal expanded into its instalment months."""
    return _months(Tables(spark, data_dir)).select(
        "deal_key", "plan_version", "kind", "customer", "period", "instalment"
    )


def deal_sales_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net invoiced sales per deal month, product and promo flag, with the month total."""
    t = Tables(spark, data_dir)
    return deals.deal_sales_base(_months(t), t.deal_marks, t.plan_facts, t.sku_master)


def _allocated(t: Tables) -> DataFrame:
    months = _months(t)
    base = deals.deal_sales_base(months, t.deal_marks, t.plan_facts, t.sku_master)
    return deals.allocate_lump_sums(months, base)


def allocate_lump_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal instalments spread over their sales base by NIS share."""
    return _allocated(Tables(spark, data_dir)).drop("deal_key")


def resolve_fallback_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """The planning SKU that takes each deal's unallocated amounts."""
    t = Tables(spark, data_dir)
    return deals.resolve_fallback_sku(t.lump_deals, t.deal_marks, t.sku_master)


def _unallocated(t: Tables, allocated: DataFrame) -> DataFrame:
    fallback = deals.resolve_fallback_sku(t.lump_deals, t.deal_marks, t.sku_master)
    return deals.post_unallocated(_months(t), allocated, fallback)


def post_unallocated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instalment parts the sales base did not absorb, on the fallback SKU."""
    t = Tables(spark, data_dir)
    return _unallocated(t, _allocated(t)).drop("deal_key")


def lump_sum_postings(t: Tables) -> DataFrame:
    """All deal postings (allocations and residuals) as sparse forecast fact rows."""
    allocated = cut_lineage(_allocated(t))  # the sales base is read once, for allocations and residuals
    return deals.postings_to_facts(allocated.unionByName(_unallocated(t, allocated)), R.version_countries(t))


def lump_sum_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every deal spread over its months and products, residuals on fallback SKUs, as fact rows."""
    return lump_sum_postings(Tables(spark, data_dir))


def copy_listing_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing-fee memo line filled on forecast listing-fee deal rows of every unlocked version."""
    t = Tables(spark, data_dir)
    out = deals.copy_listing_fees(t.plan_facts, R.unlocked_versions(t))
    return out.select("plan_version", "period", "source_type", "sku", "customer", "ta_bdf_off_inv_tas", "list_fee")
