"""Profit-and-loss subtotals as Spark column expressions.

Every subtotal is a plain sum of signed ledger columns (revenue positive,
deductions and costs negative), with a missing amount counted as 0. The
expressions stay inside whole-stage codegen; nothing here calls Python per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastbook.schema import MEMO, MONEY


def z(name: str) -> Column:
    """A measure column with null read as 0."""
    return F.coalesce(F.col(name), F.lit(0.0))


def total(names) -> Column:
    return reduce(lambda a, b: a + b, [z(n) for n in names])


GOS_COLUMNS = [
    "fap1", "gos_fap1", "sales_returns_on_inv", "sales_returns_off_inv_tas",
    "sales_returns_off_inv_fin",
]
ON_INVOICE_COLUMNS = [
    "tpr_on_inv", "ta_efficiency_on_inv", "ta_bmc_on_inv", "ta_bdf_on_inv",
    "cp_incentives_on_inv", "discount1_perc", "discount1_eur", "discount1_fix",
]
# Off-invoice trade spend: these prefixes plus the discount2..discount5 families.
OFF_INVOICE_PREFIXES = (
    "ppr_off", "tpr_off", "cp_incentives_off", "ta_efficiency_off", "ta_bdf_off",
    "ta_bmc_off", "discount2", "discount3", "discount4", "discount5",
)
OFF_INVOICE_COLUMNS = [c for c in MONEY if c.startswith(OFF_INVOICE_PREFIXES)]
COGS_COLUMNS = [
    "greendot", "eco_tax_levy", "ecotax", "mb", "cost_of_sales", "mb_adjustments",
    "extra_costs", "display_costs",
]
TAX_COLUMNS = ["excise_tax", "coffee_tax"]
AP_COLUMNS = ["brewer_support", "promotion_other", "adv_working_media", "adv_non_working_media"]
WD_COLUMNS = ["shipping", "warehouse"]
# The thirteen overhead lines (selling and other SG&A).
OSA_COLUMNS = [
    "selling_field", "selling_office", "marketing", "r_and_d", "central_design",
    "finance", "strategy", "hr", "communication", "it", "legal",
    "general_management", "operations",
]
EBIT_COLUMNS = [c for c in MONEY if c not in MEMO]


def gos() -> Column:
    return total(GOS_COLUMNS)


def on_invoice() -> Column:
    return total(ON_INVOICE_COLUMNS)


def nis() -> Column:
    return gos() + z("lpa") + z("ppr_on_inv") + on_invoice()


def trade_spend() -> Column:
    return (nis() - gos()) + z("term_of_payment") + z("royalty_income") + total(OFF_INVOICE_COLUMNS)


def nos() -> Column:
    return gos() + trade_spend()


def cogs() -> Column:
    return total(COGS_COLUMNS)


def gp() -> Column:
    return nos() + z("excise_tax") + z("coffee_tax") + cogs()


def ap() -> Column:
    return total(AP_COLUMNS)


def wd() -> Column:
    return total(WD_COLUMNS)


def osa() -> Column:
    return total(OSA_COLUMNS)


def ebit() -> Column:
    return gp() + ap() + wd() + osa()


def volume_tons() -> Column:
    """Volume of weight-measured rows; both spellings of the ton unit count."""
    return F.when(F.col("volume_type").isin("Ton", "Tons"), z("volume")).otherwise(F.lit(0.0))


# Name -> expression, in waterfall order; used by every report.
SUBTOTALS = {
    "gos": gos,
    "nis": nis,
    "trade_spend": trade_spend,
    "nos": nos,
    "cogs": cogs,
    "gp": gp,
    "ap": ap,
    "wd": wd,
    "osa": osa,
    "ebit": ebit,
    "volume_tons": volume_tons,
}


def subtotal(name: str) -> Column:
    return SUBTOTALS[name]().alias(name)


# Column that holds each subtotal after :func:`with_subtotals`.
STAGED = {
    "gos": "_gos", "nis": "_nis", "trade_spend": "_ts", "nos": "_nos", "cogs": "_cogs", "gp": "_gp",
    "ap": "_ap", "wd": "_wd", "osa": "_osa", "ebit": "_ebit",
}


def with_subtotals(df: DataFrame) -> DataFrame:
    """``df`` with every subtotal as a column, each computed once from the one below it.

    Same sums in the same order as the single expressions above, but the plan
    holds each partial sum once instead of re-expanding it in every higher
    subtotal; unused subtotals are pruned by the optimizer.
    """
    c = F.col
    out = df.withColumns({
        "_gos": gos(), "_oninv": on_invoice(), "_off": total(OFF_INVOICE_COLUMNS), "_cogs": cogs(),
        "_ap": ap(), "_wd": wd(), "_osa": osa(),
    })
    out = out.withColumn("_nis", c("_gos") + z("lpa") + z("ppr_on_inv") + c("_oninv"))
    out = out.withColumn("_ts", (c("_nis") - c("_gos")) + z("term_of_payment") + z("royalty_income") + c("_off"))
    out = out.withColumn("_nos", c("_gos") + c("_ts"))
    out = out.withColumn("_gp", c("_nos") + z("excise_tax") + z("coffee_tax") + c("_cogs"))
    return out.withColumn("_ebit", c("_gp") + c("_ap") + c("_wd") + c("_osa"))


def staged(name: str) -> Column:
    """A subtotal column of a frame made by :func:`with_subtotals`."""
    return F.col(STAGED[name])
