"""Loaders: submitted planning workbooks and ledger extracts to typed records.

Each loader reads the cells of accepted workbooks of one job, turns the fixed
sheet layout into one record per sheet row (one hash aggregation), unpivots the
month block inside the row and keeps only cells that hold a finite non-zero
number. Nothing is collected to the driver; all workbooks of a job, for any
number of versions, load in one pass.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastbook.functions import periods
from roastbook.functions.cells import integer, is_error, nonzero_number, number, present
from roastbook.sources.sheets import header_cells, sheet_records, sheet_rows, unpivot_months
from roastbook.sources.submissions import accepted_workbooks

# Advertising and promotion labels of the A&P sheet and the measure each feeds.
AP_LABELS = {
    "Adv Work Media": "adv_working_media",
    "Adv Non Work Med": "adv_non_working_media",
    "Brewer Support": "brewer_support",
    "Promotion Other": "promotion_other",
}

# Overhead labels of the SG&A sheet and the measure each feeds.
SGA_LABELS = {
    "Selling - Field": "selling_field",
    "Selling - Office": "selling_office",
    "Marketing": "marketing",
    "Research & Development expenses": "r_and_d",
    "Central design expenses": "central_design",
    "Finance expenses": "finance",
    "Strategy expenses": "strategy",
    "Human resources expenses": "hr",
    "Communication expenses": "communication",
    "IT expenses": "it",
    "Legal expenses": "legal",
    "General Management expenses": "general_management",
    "Operations expenses": "operations",
}

# Distribution and warehousing sheets and the measure each feeds.
LOGISTICS_SHEETS = {
    "Distribution costs per kg": "shipping",
    "Warehousing costs per kg": "warehouse",
}

# The four per-kg cost sheets; the sheet name is the cost line type.
PER_KG_COST_SHEETS = ["EcoTax € kg", "MB € kg ex display-costs", "Display € kg", "cost ADJ € kg"]
ABSOLUTE_COST_SHEET = "cost ADJ abs"

# Customer condition sheets of the rate workbook and the kind of rate each holds.
CONDITION_SHEETS = {
    "Std PPP per customer": "ppp",
    "TPR-% promo-share": "promo_share",
    "TPR-on invoice": "tpr_on",
    "TPR-off invoice": "tpr_off",
    "Bonus-% from NIS": "bonus",
    "Cash disc-% from NIS": "cash_discount",
}
LIST_PRICE_SHEET = "GOS national"

# Lump-sum deal sheets and the deal kind each holds.
DEAL_SHEETS = {
    "Folders-Ads_XL-Reporting": "Fol",
    "Listing fees_XL-Reporting": "LF",
    "TPRs Lump sum_XL-Reporting": "TPR",
}

# Annual-plan measure names (compared case-insensitively) and their staged column.
ANNUAL_PLAN_MEASURES = {
    "volume": "volume",
    "fap1": "fap1",
    "lpa": "lpa",
    "discount1eur": "discount1_eur",
    "discount4eur": "discount4_eur",
    "discount3eur": "discount3_eur",
    "14_3termofpayment": "term_of_payment",
    "discount5eur": "discount5_eur",
    "107_tabdfoffinvtas": "ta_bdf_off_inv_tas",
    "17_1onelistfee": "list_fee",
    "discount2fix": "discount2_fix",
    "mb": "mb",
    "displaycosts": "display_costs",
    "ecotax": "ecotax",
}
ANNUAL_PLAN_SHEET_PREFIX = "Import-File_XLR-"

# Invoice labels of the ledger extract and the suffix of the measures they route to.
INVOICE_LABELS = {
    "On Invoice": "on_inv",
    "Off Invoice TAS": "off_inv_tas",
    "Off Invoice FIN": "off_inv_fin",
}


RUN_COLUMNS = ["workbook", "plan_version", "country", "from_period", "to_period", "mode", "v_from", "v_to"]


def _runs(runs: DataFrame) -> DataFrame:
    """The run frame in one fixed projection, so every use in a plan shares one broadcast."""
    return F.broadcast(runs.select(*[c for c in RUN_COLUMNS if c in runs.columns]))


def _cells_of(cells: DataFrame, runs: DataFrame, sheet_filter: Column) -> DataFrame:
    """Cells of the given runs' workbooks on the matching sheets (runs: one row per workbook)."""
    return cells.filter(sheet_filter).join(_runs(runs), "workbook", "left_semi")


def _months_in(m: Column, first: Column, last: Column) -> Column:
    return (m >= first) & (m <= last)


def _nonzero(parsed: Column) -> Column:
    """A parsed number cell when it is non-zero, else null."""
    return F.when(parsed != 0, parsed)


def _months(prefix: str, offset: int) -> dict[str, int]:
    return {f"{prefix}{m}": m + offset for m in range(1, 13)}


# ---------------------------------------------------------------- sales volume


def load_sales_volume(cells: DataFrame, submissions: DataFrame, plan_versions: DataFrame) -> DataFrame:
    """Customer-by-category sales volume, first forecast month to December, in kg."""
    runs = accepted_workbooks(submissions, plan_versions, cells, "sales_volume", latest_per_version=True)
    body = _cells_of(cells, runs, F.col("sheet") == "Sales")
    rows = sheet_records(body, first_row=4, needs=5, text={"planning_customer": 5, "planning_category": 7},
                         numbers=_months("m", 7))
    long = unpivot_months(rows, "m").join(_runs(runs), "workbook")
    n = _nonzero(F.col("cell"))
    return long.filter(
        _months_in(F.col("month"), periods.month(F.col("v_from")), F.lit(12)) & n.isNotNull()
    ).select(
        "plan_version",
        "planning_customer",
        "planning_category",
        F.lit("NonPromo").alias("promo"),
        periods.period_of(periods.year(F.col("v_from")), F.col("month")).alias("period"),
        (n * 1000.0).alias("volume"),
    )


# ---------------------------------------------------------------- volume splits


def _split_rows(cells: DataFrame, runs: DataFrame) -> DataFrame:
    body = _cells_of(cells, runs, F.col("sheet").startswith("C_"))
    rows = sheet_records(body, first_row=3, needs=3, text={"alternative_sku": 1, "label": 2},
                         numbers={**_months("s", 4), **_months("v", 18)})
    customers = header_cells(body, {"customer": (1, 1)}).select(
        "workbook", "sheet", F.trim("customer").alias("customer")
    )
    rows = rows.join(customers, ["workbook", "sheet"], "left")
    long = unpivot_months(rows, "s", value="split_cell", extra={"volume_cell": "v"})
    return long.join(_runs(runs), "workbook").filter(
        _months_in(F.col("month"), periods.month(F.col("v_from")), F.lit(12))
    )


def load_saved_splits(cells: DataFrame, submissions: DataFrame, plan_versions: DataFrame) -> DataFrame:
    """Planner-edited non-zero split per version, month, SKU and customer."""
    runs = accepted_workbooks(submissions, plan_versions, cells, "volume_split", latest_per_version=True)
    long = _split_rows(cells, runs).filter(F.col("label").contains(" |"))
    split = _nonzero(F.col("split_cell"))
    return long.filter(split.isNotNull()).select(
        "plan_version",
        periods.period_of(periods.year(F.col("v_from")), F.col("month")).alias("period"),
        F.substring_index("label", " |", 1).alias("sku"),
        "customer",
        "alternative_sku",
        split.alias("split"),
    )


def load_forecast_volume(cells: DataFrame, submissions: DataFrame, plan_versions: DataFrame) -> DataFrame:
    """Product forecast volume of edited split sheets where both split and volume are non-zero.

    Returns fact keys and volume; unit conversion and the volume type are applied
    by the caller from the product master.
    """
    runs = accepted_workbooks(submissions, plan_versions, cells, "volume_split", latest_per_version=True)
    long = _split_rows(cells, runs).filter(F.col("label").contains(" |"))
    split = _nonzero(F.col("split_cell"))
    volume = _nonzero(F.col("volume_cell"))
    return long.filter(split.isNotNull() & volume.isNotNull()).select(
        "plan_version",
        "country",
        periods.period_of(periods.year(F.col("v_from")), F.col("month")).alias("period"),
        F.lit("FCVolume").alias("source_type"),
        F.lit(True).alias("forecast"),
        F.substring_index("label", " |", 1).alias("sku"),
        "customer",
        F.lit("NonPromo").alias("promo"),
        F.lit("On").alias("invoice_channel"),
        volume.alias("volume"),
    )


def split_sheet_rejects(cells: DataFrame, submissions: DataFrame, plan_versions: DataFrame) -> DataFrame:
    """Split sheet rows whose product label lacks the ``SKU |`` separator."""
    runs = accepted_workbooks(submissions, plan_versions, cells, "volume_split", latest_per_version=True)
    body = _cells_of(cells, runs, F.col("sheet").startswith("C_"))
    rows = sheet_rows(body, first_row=3, needs=3, columns={"label": 2})
    return rows.filter(~F.coalesce(F.col("label").contains(" |"), F.lit(False))).select(
        "workbook", "sheet", "row", "label", F.lit("no sku separator").alias("reason")
    )


# ---------------------------------------------------------------- costs


def load_cost_inputs(cells: DataFrame, submissions: DataFrame, plan_versions: DataFrame) -> DataFrame:
    """Per-kg cost rates and absolute cost adjustments per SKU and forecast month."""
    runs = accepted_workbooks(submissions, plan_versions, cells, "cost_input", latest_per_version=True)
    sheets = PER_KG_COST_SHEETS + [ABSOLUTE_COST_SHEET]
    body = _cells_of(cells, runs, F.col("sheet").isin(sheets))
    per_kg = sheet_records(
        body.filter(F.col("sheet") != ABSOLUTE_COST_SHEET), first_row=3, needs=1, text={"sku": 1},
        numbers=_months("m", 5),
    ).withColumn("customer", F.lit(None).cast("string"))
    absolute_body = body.filter(F.col("sheet") == ABSOLUTE_COST_SHEET)
    absolute = sheet_records(
        absolute_body, first_row=3, needs=1, text={"sku": 1}, numbers=_months("m", 3)
    ).join(header_cells(absolute_body, {"customer": (1, 2)}), ["workbook", "sheet"], "left")
    rows = per_kg.unionByName(absolute)
    long = unpivot_months(rows, "m").join(_runs(runs), "workbook")
    n = _nonzero(F.col("cell"))
    return long.filter(
        _months_in(F.col("month"), periods.month(F.col("v_from")), F.lit(12)) & n.isNotNull()
    ).select(
        "plan_version",
        periods.period_of(periods.year(F.col("v_from")), F.col("month")).alias("period"),
        "sku",
        F.col("sheet").alias("line_type"),
        "customer",
        n.alias("amount"),
    )


# ---------------------------------------------------------------- prices and trade terms


def load_rate_conditions(cells: DataFrame, submissions: DataFrame, plan_versions: DataFrame) -> DataFrame:
    """List prices per piece by level and six customer condition rates by customer, level and month."""
    runs = accepted_workbooks(submissions, plan_versions, cells, "rate_conditions", latest_per_version=True)
    sheets = [LIST_PRICE_SHEET] + list(CONDITION_SHEETS)
    body = _cells_of(cells, runs, F.col("sheet").isin(sheets))
    run_cols = _runs(runs)

    prices = sheet_records(
        body.filter(F.col("sheet") == LIST_PRICE_SHEET), first_row=6, needs=2, text={"condition_level": 2},
        numbers=_months("m", 2),
    )
    prices = unpivot_months(prices, "m").join(run_cols, "workbook")
    p = _nonzero(F.col("cell"))
    prices = prices.filter(
        _months_in(F.col("month"), periods.month(F.col("v_from")), periods.month(F.col("v_to"))) & p.isNotNull()
    ).select(
        "plan_version",
        F.lit("list_price").alias("kind"),
        periods.period_of(periods.year(F.col("v_from")), F.col("month")).alias("period"),
        F.lit(None).cast("string").alias("customer"),
        "condition_level",
        p.alias("rate"),
    )

    cond = body.filter(F.col("sheet") != LIST_PRICE_SHEET)
    row_keys = cond.filter((F.col("row") >= 6) & (F.col("col") == 2) & present(F.col("value"))).select(
        "workbook", "sheet", "row", F.col("value").alias("condition_level")
    )
    col_keys = (
        cond.filter(F.col("row").isin(2, 4) & (F.col("col") >= 3))
        .groupBy("workbook", "sheet", "col")
        .agg(
            F.max(F.when(F.col("row") == 2, F.col("value"))).alias("customer"),
            F.max(F.when(F.col("row") == 4, F.col("value"))).alias("period_text"),
        )
        .filter(present(F.col("customer")) & integer(F.col("period_text")).isNotNull())
        .select("workbook", "sheet", "col", "customer", integer(F.col("period_text")).alias("period"))
    )
    kind = F.create_map(*[F.lit(x) for kv in CONDITION_SHEETS.items() for x in kv])[F.col("sheet")]
    r = nonzero_number(F.col("value"))
    conditions = (
        cond.filter((F.col("row") >= 6) & (F.col("col") >= 3) & r.isNotNull())
        .join(row_keys, ["workbook", "sheet", "row"])
        .join(col_keys, ["workbook", "sheet", "col"])
        .join(run_cols, "workbook")
        .select("plan_version", kind.alias("kind"), "period", "customer", "condition_level", r.alias("rate"))
    )
    return prices.unionByName(conditions)


# ---------------------------------------------------------------- ledger extract


def _c(n: int) -> Column:
    """Extract amount column n (pre-parsed to double): blank, error and text cells count 0."""
    return F.coalesce(F.col(f"n{n}"), F.lit(0.0))


def _sum(cols) -> Column:
    out = None
    for n in cols:
        out = _c(n) if out is None else out + _c(n)
    return out


# Ledger extract columns summed into each posted measure.
EXTRACT_COLUMNS = {
    "volume": [14],
    "displays": [19],
    "gos_fap1": [23, 24, 25, 26],
    "term_of_payment": [34],
    "cost_of_sales": [81, 82, 83, 85, 88, 101, 102, 103, 106, 107, 108, 114, 117, 118, 119, 120],
    "display_costs": [84],
    "greendot": [86],
    "royalty_income": [76],
    "list_fee": [71],
    "special_occasion": [65],
}
# Column 87 is coffee tax, posted with its sign flipped.
COFFEE_TAX_COLUMN = 87
# Families routed to the on-invoice or one of the off-invoice measures by the invoice label.
ROUTED_COLUMNS = {
    "returns": [29],
    "ppr": [39, 40],
    "efficiency": [32, 33, 35],
    "tpr": [44, 45, 46],
    "incentives": [49],
    "bmc": [54, 55, 56],
    "bdf": list(range(60, 73)),
}
# Measure name stem of each routed family.
ROUTED_MEASURES = {
    "returns": "sales_returns",
    "ppr": "ppr",
    "efficiency": "ta_efficiency",
    "tpr": "tpr",
    "incentives": "cp_incentives",
    "bmc": "ta_bmc",
    "bdf": "ta_bdf",
}


# Text columns of an extract line: line id (3), SKU (4), invoice label (6), customer (11),
# volume-unit markers (15, 16). All other used columns are amounts.
EXTRACT_TEXT_COLUMNS = [3, 4, 6, 11, 15, 16]
EXTRACT_AMOUNT_COLUMNS = sorted(
    {COFFEE_TAX_COLUMN}
    | {c for cols in EXTRACT_COLUMNS.values() for c in cols}
    | {c for cols in ROUTED_COLUMNS.values() for c in cols}
)


def extract_rows(cells: DataFrame) -> DataFrame:
    """Extract sheet cells to one record per line (rows 5 on with a line id in column 3).

    Amount cells are parsed to doubles and pivoted with a hash aggregation
    (``n{col}``); only the six text columns go through a string pivot (``c{col}``).
    Both aggregate on the sheet-row key, so the join of the two needs no further
    shuffle, and the bulk of the cells never enters a sort-based aggregation.
    """
    body = cells.filter((F.col("row") >= 5) & (F.col("sheet") == "Extract"))
    text = sheet_rows(
        body.filter(F.col("col").isin(EXTRACT_TEXT_COLUMNS)), first_row=5, needs=3,
        columns={f"c{c}": c for c in EXTRACT_TEXT_COLUMNS},
    )
    amounts = body.filter(F.col("col").isin(EXTRACT_AMOUNT_COLUMNS)).groupBy("workbook", "sheet", "row").agg(
        *[F.max(F.when(F.col("col") == c, number(F.col("value")))).alias(f"n{c}") for c in EXTRACT_AMOUNT_COLUMNS]
    )
    return text.join(amounts, ["workbook", "sheet", "row"], "left")


def _extract_rows(cells: DataFrame, runs: DataFrame) -> DataFrame:
    return extract_rows(_cells_of(cells, runs, F.col("sheet") == "Extract"))


def actuals_lines_from_rows(rows: DataFrame) -> DataFrame:
    """Extract line records (``c{n}`` text, ``n{n}`` amounts, plus run columns) to posted line amounts."""
    label = F.col("c6")
    known = label.isin(*INVOICE_LABELS)
    channel = F.when(label == "On Invoice", "On").when(label == "Off Invoice FIN", "Off_F").otherwise("Off_T")
    volume_type = F.when(~present(F.col("c15")) & present(F.col("c16")), "TonLtr").otherwise("Ton")
    cols = [
        "workbook",
        F.col("row").cast("int").alias("row"),
        "plan_version",
        F.col("from_period").alias("period"),
        F.col("c4").alias("sku"),
        F.when(F.col("c11") == "#", F.lit("999999")).otherwise(F.col("c11")).alias("customer"),
        channel.alias("invoice_channel"),
        volume_type.alias("volume_type"),
    ]
    for name in ["volume", "displays", "gos_fap1", "term_of_payment", "cost_of_sales", "display_costs", "greendot"]:
        cols.append(_sum(EXTRACT_COLUMNS[name]).alias(name))
    cols.append((-_c(COFFEE_TAX_COLUMN)).alias("coffee_tax"))
    for name in ["royalty_income", "list_fee", "special_occasion"]:
        cols.append(_sum(EXTRACT_COLUMNS[name]).alias(name))
    cols.append(label.alias("routed_label"))
    for name, src in ROUTED_COLUMNS.items():
        cols.append(F.when(known, _sum(src)).otherwise(F.lit(0.0)).alias(name))
    return rows.select(*cols)


def load_actuals_lines(cells: DataFrame, submissions: DataFrame) -> DataFrame:
    """One posted line per ledger extract row of every actuals workbook."""
    runs = submissions.filter(F.col("job") == "actuals")
    rows = _extract_rows(cells, runs).join(
        _runs(runs), "workbook"
    )
    return actuals_lines_from_rows(rows)


def extract_rejects(cells: DataFrame, submissions: DataFrame, sku_master: DataFrame) -> DataFrame:
    """Extract lines whose invoice label or product cannot be posted as given."""
    runs = submissions.filter(F.col("job") == "actuals")
    body = _cells_of(cells, runs, F.col("sheet") == "Extract")
    rows = sheet_rows(body, first_row=5, needs=3, columns={"label": 6, "sku": 4})
    rows = rows.select(
        "workbook",
        "row",
        F.when(present(F.col("label")), F.col("label")).alias("label"),
        F.when(present(F.col("sku")), F.col("sku")).alias("sku"),
    )
    known_skus = sku_master.select(F.col("sku").alias("_known")).distinct()
    rows = rows.join(known_skus, rows.sku == known_skus._known, "left")
    reasons = F.array(
        F.when(~F.coalesce(F.col("label").isin(*INVOICE_LABELS), F.lit(False)), F.lit("unknown invoice label")),
        F.when(F.col("_known").isNull(), F.lit("unknown sku")),
    )
    return rows.select("workbook", "row", F.explode(reasons).alias("reason"), "label", "sku").filter(
        F.col("reason").isNotNull()
    )


def actuals_to_facts(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Posted extract lines to sparse ``ActualsGP`` fact rows (measures not set stay null)."""
    cols = [
        "country", "plan_version", "period",
        F.lit("ActualsGP").alias("source_type"),
        F.lit(False).alias("forecast"),
        "sku", "customer",
        F.lit(None).cast("string").alias("promo"),
        "invoice_channel", "volume_type",
    ]
    plain = ["volume", "displays", "gos_fap1", "term_of_payment", "cost_of_sales", "display_costs",
             "greendot", "coffee_tax", "royalty_income", "list_fee", "special_occasion"]
    cols += [F.col(c) for c in plain]
    for fam, stem in ROUTED_MEASURES.items():
        for label, suffix in INVOICE_LABELS.items():
            target = f"{stem}_{suffix}"
            cols.append(F.when(F.col("routed_label") == label, F.col(fam)).otherwise(F.lit(0.0)).alias(target))
    return lines.join(F.broadcast(runs.select("workbook", "country")), "workbook").select(*cols)


# ---------------------------------------------------------------- budgets


def _labelled_budget(
    cells: DataFrame,
    runs: DataFrame,
    *,
    sheet_filter: Column,
    first_row: int,
    needs: int,
    columns: dict[str, int],
    month_offset: int,
) -> DataFrame:
    body = _cells_of(cells, runs, sheet_filter)
    rows = sheet_records(body, first_row=first_row, needs=needs, text=columns, numbers=_months("m", month_offset))
    return rows, body


def _post_budget(long: DataFrame, label_map: Column, source_type: str, forecast: Column | None = None) -> DataFrame:
    n = _nonzero(F.col("cell"))
    period = periods.period_of(periods.year(F.col("from_period")), F.col("month"))
    out = long.filter(
        _months_in(F.col("month"), periods.month(F.col("from_period")), periods.month(F.col("to_period")))
        & n.isNotNull()
        & label_map.isNotNull()
    ).select(
        "workbook",
        "plan_version",
        "country",
        period.alias("period"),
        F.lit(source_type).alias("source_type"),
        (forecast if forecast is not None else F.lit(True)).alias("forecast"),
        "sku",
        "customer",
        F.lit("NonPromo").alias("promo"),
        label_map.alias("measure"),
        (-n).alias("amount"),
    )
    return out


def _map_of(d: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in d.items() for x in kv])


def _ap_long(cells: DataFrame, runs: DataFrame) -> DataFrame:
    rows, body = _labelled_budget(
        cells, runs, sheet_filter=F.col("sheet") == "A&P", first_row=3, needs=5,
        columns={"label": 4, "sku": 5}, month_offset=5,
    )
    customer = header_cells(body, {"customer": (1, 4)})
    rows = rows.join(customer, ["workbook", "sheet"], "left")
    return unpivot_months(rows, "m").join(
        _runs(runs), "workbook"
    )


def _ap_budget(cells: DataFrame, runs: DataFrame) -> DataFrame:
    """A&P budget sheet to negated forecast amounts, one measure per known label."""
    return _post_budget(_ap_long(cells, runs), _map_of(AP_LABELS)[F.col("label")], "A&P AOP17")


def _ap_actuals_forecast(cells: DataFrame, runs: DataFrame) -> DataFrame:
    """A&P actuals-and-forecast sheet: months before the forecast start, or Actuals mode, post as actuals."""
    period = periods.period_of(periods.year(F.col("from_period")), F.col("month"))
    actual = (period < F.col("v_from")) | F.coalesce(F.col("mode") == "Actuals", F.lit(False))
    return _post_budget(_ap_long(cells, runs), _map_of(AP_LABELS)[F.col("label")], "AP ACT & FC", ~actual)


def _logistics_budget(cells: DataFrame, runs: DataFrame) -> DataFrame:
    """Distribution and warehousing budget sheets, each read up to its Total row."""
    rows, body = _labelled_budget(
        cells, runs, sheet_filter=F.col("sheet").isin(*LOGISTICS_SHEETS), first_row=3, needs=1,
        columns={"sku": 1}, month_offset=3,
    )
    # First Total row per sheet, as an aggregate joined back (a sheet never lands in one task).
    stops = (
        rows.filter(F.col("sku").startswith("Total"))
        .groupBy("workbook", "sheet")
        .agg(F.min("row").alias("_stop"))
    )
    rows = rows.join(stops, ["workbook", "sheet"], "left").filter(
        F.col("_stop").isNull() | (F.col("row") < F.col("_stop"))
    ).drop("_stop")
    rows = rows.join(header_cells(body, {"customer": (1, 2)}), ["workbook", "sheet"], "left")
    long = unpivot_months(rows, "m").join(
        _runs(runs), "workbook"
    )
    return _post_budget(long, _map_of(LOGISTICS_SHEETS)[F.col("sheet")], "WD AOP17")


def _sga_budget(cells: DataFrame, runs: DataFrame) -> DataFrame:
    """Overhead budget: thirteen labelled lines per month, posted to the workbook's planning SKU and customer."""
    rows, _ = _labelled_budget(
        cells, runs, sheet_filter=F.col("sheet") == "SGA", first_row=3, needs=1,
        columns={"label": 1}, month_offset=1,
    )
    params = header_cells(
        _cells_of(cells, runs, F.col("sheet") == "Parameters"), {"sku": (1, 2), "customer": (2, 2)}
    ).drop("sheet")
    rows = rows.join(params, "workbook", "left")
    long = unpivot_months(rows, "m").join(
        _runs(runs), "workbook"
    )
    return _post_budget(long, _map_of(SGA_LABELS)[F.col("label")], "AOPSGA")


# Budget jobs: the source type of their ledger rows and how their sheets are read.
BUDGET_SOURCES = {
    "ap_budget": "A&P AOP17",
    "ap_actuals_forecast": "AP ACT & FC",
    "logistics_budget": "WD AOP17",
    "sga_budget": "AOPSGA",
}
_BUDGET_READERS = {
    "ap_budget": _ap_budget,
    "ap_actuals_forecast": _ap_actuals_forecast,
    "logistics_budget": _logistics_budget,
    "sga_budget": _sga_budget,
}


def load_budget(cells: DataFrame, submissions: DataFrame, plan_versions: DataFrame, job: str) -> DataFrame:
    """The amounts of every accepted workbook of a budget job, also of those that a later workbook replaces."""
    runs = accepted_workbooks(submissions, plan_versions, cells, job)
    return _BUDGET_READERS[job](cells, runs).drop("workbook")


def owned_budget_lines(cells: DataFrame, runs: DataFrame, owners: DataFrame, jobs: Iterable[str] = tuple(BUDGET_SOURCES)) -> DataFrame:
    """The budget amounts to post: of each month, only those of the workbook that owns it.

    ``runs`` are the accepted workbooks of the budget jobs and ``owners`` the workbook of each of their months.
    """
    lines = [_BUDGET_READERS[job](cells, runs.filter(F.col("job") == job)) for job in jobs]
    owned = owners.select("workbook", "period").distinct()
    return reduce(DataFrame.unionByName, lines).join(owned, ["workbook", "period"], "left_semi")


def budget_rejects(cells: DataFrame, submissions: DataFrame, plan_versions: DataFrame) -> DataFrame:
    """Budget sheet rows whose label or measure name has no target column."""
    def counted(rows, first, last):
        n = F.lit(0)
        for c in range(first, last + 1):
            n = n + F.when(nonzero_number(F.col(f"a{c}")).isNotNull(), 1).otherwise(0)
        return n.cast("bigint")

    ap_runs = submissions.filter(F.col("job").isin("ap_budget", "ap_actuals_forecast"))
    ap = sheet_rows(
        _cells_of(cells, ap_runs, F.col("sheet") == "A&P"), first_row=3, needs=5,
        columns={"label": 4, **{f"a{c}": c for c in range(6, 18)}},
    ).filter(~F.coalesce(F.col("label").isin(*AP_LABELS), F.lit(False)))
    ap = ap.select("workbook", "sheet", "row", F.when(present(F.col("label")), F.col("label")).alias("label"),
                   counted(ap, 6, 17).alias("cells"))

    sga_runs = submissions.filter(F.col("job") == "sga_budget")
    sga = sheet_rows(
        _cells_of(cells, sga_runs, F.col("sheet") == "SGA"), first_row=3, needs=1,
        columns={"label": 1, **{f"a{c}": c for c in range(2, 14)}},
    ).filter(~F.coalesce(F.col("label").isin(*SGA_LABELS), F.lit(False)))
    sga = sga.select("workbook", "sheet", "row", F.when(present(F.col("label")), F.col("label")).alias("label"),
                     counted(sga, 2, 13).alias("cells"))

    aop_runs = submissions.filter(F.col("job") == "annual_plan")
    aop = sheet_rows(
        _cells_of(cells, aop_runs, F.col("sheet").startswith(ANNUAL_PLAN_SHEET_PREFIX)), first_row=2, needs=3,
        columns={"label": 3, **{f"a{c}": c for c in range(6, 18)}},
    ).filter(~F.coalesce(F.lower("label").isin(*ANNUAL_PLAN_MEASURES), F.lit(False)))
    aop = aop.select("workbook", "sheet", "row", F.when(present(F.col("label")), F.col("label")).alias("label"),
                     counted(aop, 6, 17).alias("cells"))
    return ap.unionByName(sga).unionByName(aop)


# ---------------------------------------------------------------- annual plan


def stage_annual_plan(cells: DataFrame, submissions: DataFrame, plan_versions: DataFrame) -> DataFrame:
    """One staged row per non-zero annual-plan cell with its version, product, customer and month."""
    runs = accepted_workbooks(submissions, plan_versions, cells, "annual_plan")
    body = _cells_of(cells, runs, F.col("sheet").startswith(ANNUAL_PLAN_SHEET_PREFIX))
    keys = sheet_rows(body, first_row=2, needs=3, columns={"measure": 3, "sku": 4, "customer": 5})
    headers = body.filter((F.col("row") == 1) & F.col("col").between(6, 17)).select(
        "workbook", "sheet", "col",
        F.concat(F.substring("value", 1, 4), F.substring("value", -2, 2)).try_cast("int").alias("period"),
    )
    n = nonzero_number(F.col("value"))
    values = body.filter((F.col("row") >= 2) & F.col("col").between(6, 17) & n.isNotNull()).select(
        "workbook", "sheet", "row", "col", n.alias("amount")
    )
    return (
        values.join(keys, ["workbook", "sheet", "row"])
        .join(headers, ["workbook", "sheet", "col"], "left")
        .join(_runs(runs), "workbook")
        .select("workbook", "sheet", "row", "col", "plan_version", "country", "period", "measure", "sku",
                "customer", "amount")
    )


def consolidate_annual_plan(stage: DataFrame) -> DataFrame:
    """Staged cells to one signed ``GP AOP17`` fact row per version, country, month, product and customer."""
    staged = stage.withColumn("_m", _map_of(ANNUAL_PLAN_MEASURES)[F.lower("measure")]).filter(
        F.col("_m").isNotNull()
    )

    def s(col):
        return F.coalesce(F.sum(F.when(F.col("_m") == col, F.col("amount"))), F.lit(0.0))

    aggs = [s("volume").alias("volume"), s("fap1").alias("fap1")]
    aggs += [(-s(c)).alias(c) for c in ["term_of_payment", "lpa", "discount1_eur", "discount4_eur",
                                         "discount3_eur", "ta_bdf_off_inv_tas", "list_fee"]]
    aggs += [
        s("discount5_eur").alias("discount5_eur"),
        (-s("discount2_fix")).alias("discount2_fix"),
        (s("display_costs") - s("mb")).alias("mb"),
        (-s("display_costs")).alias("display_costs"),
        (-s("ecotax")).alias("ecotax"),
    ]
    out = staged.groupBy("plan_version", "country", "period", "sku", "customer").agg(*aggs)
    return out.select(
        "plan_version", "country", "period",
        F.lit("GP AOP17").alias("source_type"), F.lit(True).alias("forecast"),
        "sku", "customer", F.lit("NonPromo").alias("promo"), F.lit("").alias("invoice_channel"),
        "volume", "fap1", "term_of_payment", "lpa", "discount1_eur", "discount4_eur", "discount3_eur",
        "ta_bdf_off_inv_tas", "list_fee", "discount5_eur", "discount2_fix", "mb", "display_costs", "ecotax",
    )


# ---------------------------------------------------------------- deals


def load_deals(cells: DataFrame, submissions: DataFrame, plan_versions: DataFrame) -> DataFrame:
    """Deal sheets transposed: one record per deal column with the pricing levels it covers."""
    runs = accepted_workbooks(submissions, plan_versions, cells, "lump_sum")
    body = _cells_of(cells, runs, F.col("sheet").isin(*DEAL_SHEETS))
    heads = (
        body.filter((F.col("col") >= 3) & F.col("row").isin(2, 3, 5, 9, 10, 11))
        .groupBy("workbook", "sheet", "col")
        .agg(*[F.max(F.when(F.col("row") == r, F.col("value"))).alias(f"r{r}") for r in (2, 3, 5, 9, 10, 11)])
        .filter(present(F.col("r2")))
    )
    levels = body.filter((F.col("row") >= 13) & (F.col("col") == 2) & present(F.col("value"))).select(
        "workbook", "sheet", "row", F.trim("value").alias("level")
    )
    marks = (
        body.filter((F.col("row") >= 13) & (F.col("col") >= 3) & (F.upper("value") == "X"))
        .select("workbook", "sheet", "row", "col")
        .join(levels, ["workbook", "sheet", "row"])
        .groupBy("workbook", "sheet", "col")
        .agg(F.array_sort(F.collect_set("level")).alias("levels"))
    )
    amount_n = nonzero_number(F.col("r5"))
    to_p = integer(F.col("r10"))
    kind = _map_of(DEAL_SHEETS)[F.col("sheet")]
    deals = heads.join(marks, ["workbook", "sheet", "col"], "left").join(
        _runs(runs), "workbook"
    )
    return deals.filter(
        ~is_error(F.col("r2")) & amount_n.isNotNull() & to_p.isNotNull() & (to_p >= F.col("v_from"))
    ).select(
        "plan_version",
        F.concat_ws("|", "workbook", "sheet", F.col("col").cast("string")).alias("deal_key"),
        F.col("r3").alias("deal_id"),
        kind.alias("kind"),
        F.col("r2").alias("customer"),
        amount_n.alias("amount"),
        integer(F.col("r9")).alias("from_period"),
        to_p.alias("to_period"),
        integer(F.col("r11")).alias("divisor"),
        F.coalesce(F.col("levels"), F.array().cast("array<string>")).alias("levels"),
    )


def deal_sheet_rejects(cells: DataFrame, submissions: DataFrame, plan_versions: DataFrame) -> DataFrame:
    """Deals read from deal sheets that cannot be allocated, one row per reason."""
    deals = load_deals(cells, submissions, plan_versions)
    reasons = F.array(
        F.when(F.size("levels") == 0, F.lit("no scope")),
        F.when(F.col("divisor").isNull(), F.lit("missing divisor")),
        F.when(F.col("divisor") == 0, F.lit("zero divisor")),
        F.when(F.col("to_period") < F.col("from_period"), F.lit("ends before start")),
    )
    return deals.select("deal_key", "plan_version", F.explode(reasons).alias("reason")).filter(
        F.col("reason").isNotNull()
    )
