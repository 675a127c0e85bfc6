"""Reporting jobs over a data directory: P&L measures, bases, report slices and pick lists.

Each job reads the ledger tables of ``data_dir`` and returns a lazy DataFrame;
nothing is computed until the caller writes or collects it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastbook.operators import comparisons, enrich, reports, volume
from roastbook.plans import runs as R
from roastbook.sources.tables import Tables


def pl_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """P&L subtotals from gross sales down to EBIT for every fact row."""
    return enrich.pl_measures(Tables(spark, data_dir).plan_facts)


def enriched_pl_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with product and customer attributes."""
    t = Tables(spark, data_dir)
    return enrich.enrich_facts(t.plan_facts, t.sku_master, t.customer_master)


def pl_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key measures per fact key combination with product and customer attributes."""
    t = Tables(spark, data_dir)
    return reports.pl_base(t.plan_facts, t.sku_master, t.customer_master)


def scan_plan_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts of the latest closed month's version and country over that version's horizon."""
    t = Tables(spark, data_dir)
    run = R.month_close_runs(t).select("plan_version", "country").distinct()
    horizon = t.plan_versions.select("plan_version", F.col("from_period").alias("_p1"), F.col("to_period").alias("_p2"))
    rows = t.plan_facts.join(run, ["plan_version", "country"], "left_semi").join(horizon, "plan_version")
    rows = rows.filter(F.col("period").between(F.col("_p1"), F.col("_p2")))
    return rows.select("country", "period", "source_type", "sku", "customer", "volume")


def filter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the month-close version and country, restricted to profit centres of active products."""
    t = Tables(spark, data_dir)
    p = R.report_parameters(t)
    active_centres = t.sku_master.filter(
        F.coalesce(F.col("active"), F.lit(False)) & F.col("profit_center").isNotNull()
    ).select("profit_center")
    return reports.filter_report(t.plan_facts, t.sku_master, t.customer_master, p["plan"], p["country"],
                                 profit_centers=active_centres)


def pl_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """The P&L waterfall from gross sales to EBIT per version, country, month and actual/forecast."""
    return reports.pl_waterfall(Tables(spark, data_dir).plan_facts)


def customer_category_pl(spark: SparkSession, data_dir: str) -> DataFrame:
    """P&L by condition customer and product grouping per version, country and month."""
    t = Tables(spark, data_dir)
    return reports.customer_category_pl(t.plan_facts, t.sku_master, t.customer_master)


def ytd_ytg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year to date / to go / full year per version and profit centre at the latest closed month."""
    t = Tables(spark, data_dir)
    p = R.report_parameters(t)
    return reports.ytd_ytg(t.plan_facts, t.sku_master, p["as_of_period"], p["country"])


def compare_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month-close version against its budget, previous forecast and actuals, per profit centre."""
    t = Tables(spark, data_dir)
    p = R.report_parameters(t)
    return reports.compare_scenarios(t.plan_facts, t.sku_master, p["country"], p["plan"], p["refs"])


def customer_pl_report(spark: SparkSession, data_dir: str, profit_centers=None, condition_customers=None) -> DataFrame:
    """The full P&L of the month-close version against its budget, previous forecast and actuals, by customer and profit centre.

    Without restrictions it covers all profit centres and customers.
    """
    t = Tables(spark, data_dir)
    p = R.report_parameters(t)
    return comparisons.customer_pl_report(
        t.plan_facts, t.sku_master, t.customer_master, p["country"], p["plan"], p["refs"], p["as_of_period"], profit_centers, condition_customers
    )


def pl_ytd_ytg_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month-end P&L report on the business that is planned: profit centres of active products, customers with a planning customer."""
    t = Tables(spark, data_dir)
    centres = t.sku_master.filter(F.coalesce(F.col("active"), F.lit(False)) & F.col("profit_center").isNotNull()).select("profit_center")
    customers = t.customer_master.filter("planning_customer is not null and condition_customer is not null").select("condition_customer")
    return customer_pl_report(spark, data_dir, centres, customers)


def net_sales_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month-close version's net sales against its budget: volume, mix, price and assortment effects per profit centre."""
    t = Tables(spark, data_dir)
    p = R.report_parameters(t)
    return comparisons.net_sales_bridge(t.plan_facts, t.sku_master, p["country"], p["plan"], p["refs"][0])


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version's forecast volume against the actual volume, by country, month and category."""
    t = Tables(spark, data_dir)
    return comparisons.forecast_accuracy(t.plan_facts, t.sku_master)


def planning_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active products per category in sort order with their workbook labels."""
    return volume.planning_assortment(Tables(spark, data_dir).sku_master)


def planning_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with a planning customer: one planning sheet each."""
    return volume.planning_customers(Tables(spark, data_dir).customer_master)


def dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted members of each report filter dimension."""
    t = Tables(spark, data_dir)
    return reports.dimension_members(t.sku_master, t.customer_master)


def product_hierarchy_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted complete product hierarchy paths."""
    return reports.product_hierarchy_paths(Tables(spark, data_dir).sku_master)
