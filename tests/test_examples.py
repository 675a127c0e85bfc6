"""Worked examples derived by hand from the business rules. All inputs are made up for the tests."""

import pytest
from pyspark.sql import functions as F
from roastbook.sources import loaders
from tests import builders as B

V = "FCTEST"


def approx(x):
    return pytest.approx(x, rel=1e-9, abs=1e-9)


def test_annual_plan_signs(spark):
    stage = spark.createDataFrame(
        [(V, "NL", 201801, m, "A", "C1", a) for m, a in
         [("FAP1", 1000.0), ("lpa", 50.0), ("discount5eur", 7.0), ("MB", 300.0), ("DisplayCosts", 20.0)]],
        "plan_version string, country string, period int, measure string, sku string, customer string, amount double",
    )
    r = loaders.consolidate_annual_plan(stage).first()
    assert (r["fap1"], r["lpa"], r["discount5_eur"], r["mb"], r["display_costs"]) == (1000, -50, 7, -280, -20)
    assert r["source_type"] == "GP AOP17" and r["forecast"] is True


def test_sales_sheet_months_from_forecast_start(spark):
    grid = {(2, 17): "201710"}
    grid.update({(4, 5): "C1", (4, 7): "Cat", (4, 16): "9", (4, 17): "1.5", (4, 18): "0", (4, 19): "2",
                 (5, 5): "C2", (5, 7): "Cat", (5, 17): "#N/A", (5, 18): " n.a. "})
    c = B.cells(spark, "wb1", "Sales", grid)
    subs = B.table(spark, "submissions", [{"workbook": "wb1", "job": "sales_volume", "plan_version": V}])
    versions = B.table(spark, "plan_versions", [{"plan_version": V, "from_period": 201710, "to_period": 201712,
                                                 "locked": "n", "kind": "FORECAST"}])
    out = sorted((r["period"], r["volume"]) for r in loaders.load_sales_volume(c, subs, versions).collect())
    assert out == [(201710, 1500.0), (201712, 2000.0)]
    locked = B.table(spark, "plan_versions", [{"plan_version": V, "from_period": 201710, "to_period": 201712,
                                               "locked": " Y ", "kind": "FORECAST"}])
    assert loaders.load_sales_volume(c, subs, locked).count() == 0


def test_account_map_of_an_on_invoice_line(spark):
    grid = {(5, 3): "L1", (5, 4): "A", (5, 6): "On Invoice", (5, 11): "#"}
    grid.update({(5, c): str(c) for c in range(14, 121) if c not in (15, 16)})
    c = B.cells(spark, "wb1", "Extract", grid)
    subs = B.table(spark, "submissions", [{"workbook": "wb1", "job": "actuals", "plan_version": V,
                                           "country": "NL", "from_period": 201803}])
    r = loaders.load_actuals_lines(c, subs).first()
    expect = {"volume": 14, "displays": 19, "gos_fap1": 98, "term_of_payment": 34, "ppr": 79, "returns": 29,
              "efficiency": 100, "tpr": 135, "incentives": 49, "bmc": 165, "bdf": 858, "royalty_income": 76,
              "cost_of_sales": 1634, "display_costs": 84, "greendot": 86, "coffee_tax": -87, "list_fee": 71,
              "special_occasion": 65}
    assert {k: r[k] for k in expect} == expect
    assert r["customer"] == "999999" and r["invoice_channel"] == "On" and r["volume_type"] == "Ton"
    facts = loaders.actuals_to_facts(loaders.load_actuals_lines(c, subs), subs).first()
    assert facts["ta_bdf_on_inv"] == 858 and facts["ta_bdf_off_inv_tas"] == 0


def test_month_ranges_cross_year_ends_and_skip_bad_months(spark):
    from roastbook.functions import periods

    df = spark.createDataFrame([(201711, 201802), (201803, 201801), (201713, 201802), (201712, 201712)],
                               "a int, b int")
    got = [r["m"] for r in df.select(periods.months_between(F.col("a"), F.col("b")).alias("m")).collect()]
    assert got == [[201711, 201712, 201801, 201802], [], [], [201712]]


def test_rate_sheet_layout(spark):
    subs = B.table(spark, "submissions", [{"workbook": "wb", "job": "rate_conditions", "plan_version": V}])
    versions = B.table(spark, "plan_versions", [{"plan_version": V, "from_period": 201710, "to_period": 201711,
                                                 "locked": "n", "kind": "FORECAST"}])
    gos = {(6, 2): "L1", (6, 2 + 9): "1.5", (6, 2 + 10): "2", (6, 2 + 11): "3", (6, 2 + 12): "#N/A",
           (7, 2): "", (7, 12): "9"}
    ppp = {(2, 3): "C1", (4, 3): "201710", (2, 4): "C2", (4, 4): "Oct", (2, 5): "C3", (4, 5): "201711",
           (6, 2): "L1", (6, 3): "0.25", (6, 4): "0.5", (6, 5): "#DIV/0!", (7, 2): "L2", (7, 3): "0", (7, 5): "0.1"}
    cells = B.cells(spark, "wb", "GOS national", gos).unionByName(B.cells(spark, "wb", "Std PPP per customer", ppp))
    out = sorted(
        (r["kind"], r["period"], r["customer"], r["condition_level"], r["rate"])
        for r in loaders.load_rate_conditions(cells, subs, versions).collect()
    )
    assert out == [
        ("list_price", 201710, None, "L1", 2.0),
        ("list_price", 201711, None, "L1", 3.0),
        ("ppp", 201710, "C1", "L1", 0.25),
        ("ppp", 201711, "C3", "L2", 0.1),
    ]


def test_logistics_stops_at_total_and_unknown_labels_are_rejected(spark):
    subs = B.table(spark, "submissions", [
        {"workbook": "wd", "job": "logistics_budget", "plan_version": V, "country": "NL", "from_period": 201801,
         "to_period": 201802},
        {"workbook": "ap", "job": "ap_budget", "plan_version": V, "country": "NL", "from_period": 201801,
         "to_period": 201812},
    ])
    versions = B.table(spark, "plan_versions", [{"plan_version": V, "from_period": 201801, "to_period": 201812,
                                                 "locked": None, "kind": "BUDGET"}])
    wd = {(1, 2): "C9", (3, 1): "A", (3, 4): "10", (3, 5): "20", (3, 6): "30",
          (4, 1): "Total distribution", (4, 4): "1000", (5, 1): "B", (5, 4): "7"}
    ap = {(1, 4): "C9", (3, 4): "Brewer Support", (3, 5): "A", (3, 6): "5",
          (4, 4): "Radio", (4, 5): "B", (4, 6): "6", (4, 7): "0", (4, 8): "x"}
    cells = B.cells(spark, "wd", "Distribution costs per kg", wd).unionByName(B.cells(spark, "ap", "A&P", ap))
    got = sorted((r["sku"], r["period"], r["measure"], r["amount"], r["customer"])
                 for r in loaders.load_budget(cells, subs, versions, "logistics_budget").collect())
    assert got == [("A", 201801, "shipping", -10.0, "C9"), ("A", 201802, "shipping", -20.0, "C9")]
    posted = [(r["sku"], r["measure"], r["amount"]) for r in loaders.load_budget(cells, subs, versions, "ap_budget").collect()]
    assert posted == [("A", "brewer_support", -5.0)]
    rejects = [(r["sheet"], r["row"], r["label"], r["cells"]) for r in loaders.budget_rejects(cells, subs, versions).collect()]
    assert rejects == [("A&P", 4, "Radio", 1)]
