"""Typed schemas of the ledger tables and the column groups of the fact table.

Every reader passes these schemas explicitly, so types never depend on
inference (a version code such as ``01`` must stay text) and the Parquet scan
can prune to the columns a query touches.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
D = T.DoubleType()
B = T.BooleanType()

# Fact keys in storage order.
FACT_KEYS = [
    "country", "plan_version", "period", "source_type", "forecast", "sku",
    "customer", "promo", "invoice_channel", "volume_type",
]

# Quantities carried by every fact row.
QUANTITIES = ["volume", "pieces", "drinks", "discs", "displays"]

# The 76 money columns of the ledger, in storage order.
MONEY = [
    "fap1", "gos_fap1", "sales_returns_on_inv", "sales_returns_off_inv_tas",
    "sales_returns_off_inv_fin", "lpa", "ppr_on_inv", "tpr_on_inv",
    "ta_efficiency_on_inv", "ta_bmc_on_inv", "ta_bdf_on_inv",
    "cp_incentives_on_inv", "discount1_perc", "discount1_eur", "discount1_fix",
    "ppr_off_inv_fin", "ppr_off_inv_tas", "discount2_eur", "tpr_off_inv_fin",
    "tpr_off_inv_tas", "discount4_perc_fap1", "discount4_perc_nis",
    "discount4_eur", "discount4_fix", "discount2_perc_fap1",
    "discount2_perc_nis", "discount2_fix", "discount5_perc_fap1",
    "discount5_perc_nis", "discount5_eur", "discount5_fix", "term_of_payment",
    "cp_incentives_off_inv_fin", "cp_incentives_off_inv_tas",
    "ta_efficiency_off_inv_fin", "ta_efficiency_off_inv_tas",
    "ta_bdf_off_inv_fin", "ta_bdf_off_inv_tas", "ta_bmc_off_inv_fin",
    "ta_bmc_off_inv_tas", "royalty_income", "discount3_perc_fap1",
    "discount3_perc_nis", "discount3_eur", "discount3_fix", "greendot",
    "eco_tax_levy", "ecotax", "extra_costs", "display_costs", "excise_tax",
    "coffee_tax", "brewer_support", "promotion_other", "adv_working_media",
    "adv_non_working_media", "mb", "cost_of_sales", "mb_adjustments",
    "shipping", "warehouse", "selling_field", "selling_office", "marketing",
    "r_and_d", "central_design", "finance", "strategy", "hr", "communication",
    "it", "legal", "general_management", "operations", "list_fee",
    "special_occasion",
]

# Memo lines: already contained in other money columns, never added to EBIT.
MEMO = ["list_fee", "special_occasion"]

MEASURES = QUANTITIES + MONEY

FACTS = T.StructType(
    [
        T.StructField("country", S),
        T.StructField("plan_version", S),
        T.StructField("period", I),
        T.StructField("source_type", S),
        T.StructField("forecast", B),
        T.StructField("sku", S),
        T.StructField("customer", S),
        T.StructField("promo", S),
        T.StructField("invoice_channel", S),
        T.StructField("volume_type", S),
    ]
    + [T.StructField(c, D) for c in MEASURES]
)


_SIMPLE_TYPES = {"string": S, "int": I, "double": D, "boolean": B}


def struct_of(spec: str) -> T.StructType:
    """A StructType from ``"name type, ..."`` with simple types (no session needed)."""
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(T.StructField(name, _SIMPLE_TYPES[kind]))
    return T.StructType(fields)


TABLES: dict[str, T.StructType] = {
    "plan_facts": FACTS,
    "sheet_cells": struct_of("workbook string, sheet string, row int, col int, value string"),
    "submissions": struct_of(
        "workbook string, job string, plan_version string, country string, "
        "from_period int, to_period int, mode string"
    ),
    "plan_versions": struct_of(
        "plan_version string, from_period int, to_period int, locked string, kind string"
    ),
    "sku_master": struct_of(
        "sku string, active boolean, alternative_sku string, description string, "
        "sales_planning string, sort_order int, condition_level string, "
        "profit_center string, brand string, prdha1 string, prdha2 string, "
        "prdha3 string, prdha4 string, eu_product_hierarchy string, "
        "alternative_hierarchy string, bridge_hierarchy string, "
        "reporting_category string, volume_type string, weight_kg double, "
        "cups_per_kg double, discs_per_kg double"
    ),
    "customer_master": struct_of(
        "customer string, customer_name string, planning_customer string, "
        "condition_customer string, distribution_channel string"
    ),
    "display_bom": struct_of(
        "sku string, display_sku string, type string, pieces double, net_weight double"
    ),
    "price_lists": struct_of(
        "plan_version string, period int, condition_level string, price_per_piece double"
    ),
    "trade_terms": struct_of(
        "plan_version string, period int, customer string, condition_level string, "
        "kind string, rate double"
    ),
    "cost_rates": struct_of(
        "plan_version string, period int, sku string, line_type string, "
        "customer string, amount double"
    ),
    "lump_deals": struct_of(
        "deal_key string, plan_version string, deal_id string, kind string, "
        "customer string, amount double, from_period int, to_period int, divisor int"
    ),
    "deal_marks": struct_of("deal_key string, plan_version string, condition_level string"),
}
# Workbooks of a budget round, which planners send again and again, are kept apart but laid out alike.
TABLES["budget_cells"] = TABLES["sheet_cells"]
TABLES["budget_submissions"] = TABLES["submissions"]
