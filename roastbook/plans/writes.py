"""Writing imports and rebuilt versions into stored, version-partitioned tables.

Each write computes the complete new content of the versions a job touches and
replaces exactly those partitions (see :class:`roastbook.sources.store.VersionedStore`),
so a rerun after a failure leaves the same tables, and an import whose
workbook is rejected writes nothing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastbook.functions import measures as M
from roastbook.operators import costing, ledger, pricing, volume
from roastbook.plans import budgets, forecast, imports
from roastbook.plans import runs as R
from roastbook.schema import TABLES, struct_of
from roastbook.sources import loaders
from roastbook.sources.store import FactStore, VersionedStore, cut_lineage, shared_folder, trial_ledger
from roastbook.sources.submissions import accepted_workbooks
from roastbook.sources.tables import Tables

SALES_VOLUME = struct_of(
    "plan_version string, planning_customer string, planning_category string, promo string, period int, volume double"
)
SAVED_SPLITS = struct_of(
    "plan_version string, period int, sku string, customer string, alternative_sku string, split double"
)
DEAL_SCOPE = TABLES["deal_marks"]
REFERENCE_VOLUME = struct_of("plan_version string, sku string, customer string, volume double")
SPLIT_KEYS = struct_of(
    "plan_version string, alternative_sku string, customer string, sales_planning string, key_percent int, is_correction boolean"
)


def _versions(runs: DataFrame) -> list[str]:
    """The versions a run frame touches (one row per submitted workbook: a short list)."""
    return [r["plan_version"] for r in runs.select("plan_version").distinct().collect()]


def _runs(t: Tables, job: str, latest: bool = False) -> DataFrame:
    return cut_lineage(accepted_workbooks(t.submissions, t.plan_versions, t.sheet_cells, job, latest_per_version=latest))


def write_sales_volume(spark: SparkSession, data_dir: str, store: VersionedStore) -> int:
    """Replace each accepted version's stored sales volume with its latest workbook."""
    t = Tables(spark, data_dir)
    versions = _versions(_runs(t, "sales_volume", latest=True))
    return store.replace_versions(loaders.load_sales_volume(t.sheet_cells, t.submissions, t.plan_versions), versions)


def write_cost_inputs(spark: SparkSession, data_dir: str, store: VersionedStore) -> int:
    """Replace each accepted version's stored per-kg cost rates and absolute adjustments."""
    t = Tables(spark, data_dir)
    versions = _versions(_runs(t, "cost_input", latest=True))
    return store.replace_versions(loaders.load_cost_inputs(t.sheet_cells, t.submissions, t.plan_versions), versions)


def write_rate_conditions(
    spark: SparkSession, data_dir: str, prices: VersionedStore, terms: VersionedStore
) -> tuple[int, int]:
    """Replace each accepted version's list prices and customer conditions."""
    t = Tables(spark, data_dir)
    versions = _versions(_runs(t, "rate_conditions", latest=True))
    rates = loaders.load_rate_conditions(t.sheet_cells, t.submissions, t.plan_versions)
    list_prices = rates.filter(F.col("kind") == "list_price").select(
        "plan_version", "period", "condition_level", F.col("rate").alias("price_per_piece")
    )
    conditions = rates.filter(F.col("kind") != "list_price")
    return prices.replace_versions(list_prices, versions), terms.replace_versions(conditions, versions)


def write_deals(spark: SparkSession, data_dir: str, deals: VersionedStore, scope: VersionedStore) -> tuple[int, int]:
    """Replace each accepted version's stored deals and the pricing levels each deal covers.

    Deals without a marked level or a divisor can't be allocated and are not stored; the deal-sheet rejects list them.
    """
    t = Tables(spark, data_dir)
    versions = _versions(_runs(t, "lump_sum"))
    rows = loaders.load_deals(t.sheet_cells, t.submissions, t.plan_versions)
    rows = rows.filter((F.size("levels") > 0) & (F.col("divisor") != 0))
    marks = rows.select("deal_key", "plan_version", F.explode("levels").alias("condition_level"))
    return deals.replace_versions(rows.drop("levels"), versions), scope.replace_versions(marks, versions)


def write_budget(spark: SparkSession, data_dir: str, store: FactStore, *jobs: str) -> int:
    """Load the accepted workbooks of the given budget jobs, or of all of them; returns how many months they own."""
    return budgets.write_budgets(Tables(spark, data_dir), store, jobs or tuple(loaders.BUDGET_SOURCES)).count()


def write_budget_round(spark: SparkSession, data_dir: str, store: FactStore) -> int:
    """Load all budget workbooks, those of the budget round included; returns how many months they own."""
    return budgets.write_budgets(Tables(spark, data_dir).with_budget_round(), store).count()


def write_annual_plan(spark: SparkSession, data_dir: str, store: FactStore, staging: VersionedStore) -> int:
    """Replace the version's staged annual-plan cells and its ``GP AOP17`` rows, both of the workbook's country only."""
    t = Tables(spark, data_dir)
    runs = _runs(t, "annual_plan")
    versions = _versions(runs)
    stage = loaders.stage_annual_plan(t.sheet_cells, t.submissions, t.plan_versions)
    loaded = runs.select("plan_version", "country").distinct()
    staged = staging.read().filter(F.col("plan_version").isin(versions))
    others = staged.join(loaded, ["plan_version", "country"], "left_anti")
    staging.replace_versions(others.unionByName(stage, allowMissingColumns=True), versions)
    staged = staging.read().filter(F.col("plan_version").isin(versions)).join(loaded, ["plan_version", "country"], "left_semi")
    new_rows = ledger.conform(loaders.consolidate_annual_plan(staged))
    current = store.read().filter(F.col("plan_version").isin(versions))
    kept = ledger.without_slices(current, runs, "GP AOP17", all_months=True)
    return store.replace_versions(kept.unionByName(new_rows), versions)


def write_volume_split(spark: SparkSession, data_dir: str, store: FactStore, splits: VersionedStore) -> int:
    """Store the edited splits and replace every forecast row of the version by the split volume."""
    t = Tables(spark, data_dir)
    versions = _versions(_runs(t, "volume_split", latest=True))
    splits.replace_versions(loaders.load_saved_splits(t.sheet_cells, t.submissions, t.plan_versions), versions)
    split = ledger.conform(imports.volume_split_import(spark, data_dir))
    current = store.read().filter(F.col("plan_version").isin(versions))
    kept = current.filter(~F.coalesce(F.col("forecast"), F.lit(False)))
    return store.replace_versions(kept.unionByName(split), versions)


def write_split_keys(
    t: Tables, planning: DataFrame, reference: VersionedStore, keys: VersionedStore, history_from: str | None = None
) -> DataFrame:
    """Store the reference volume and whole-percent keys of the versions being planned, in place of earlier ones.

    Both stand under the version that is planned, though the history may be another's. Returns the stored reference volume.
    """
    versions = _versions(planning)
    rows = volume.reference_volume(t.plan_facts, t.sku_master, R.history_runs(planning, history_from))
    reference.replace_versions(rows, versions)
    stored = reference.read([(v,) for v in versions])
    keys.replace_versions(volume.round_keys_to_100(volume.distribution_keys(stored, t.sku_master)), versions)
    return stored


def write_seeded_forecast(spark: SparkSession, data_dir: str, store: FactStore, reference: VersionedStore, keys: VersionedStore) -> int:
    """Give every version with an accepted sales workbook its product volume, from the history of the actuals version.

    The version's forecast rows are replaced and its actual rows stay. Locked versions are refused with their workbooks.
    """
    t = Tables(spark, data_dir, plan_facts=store.read())
    planning = cut_lineage(R.volume_planning_runs(t))
    write_split_keys(t, planning, reference, keys, forecast.ACTUALS)
    slices = [(v,) for v in _versions(planning)]
    kept = store.read(slices).filter(~F.coalesce(F.col("forecast"), F.lit(False)))
    return store.replace_slices(kept.unionByName(ledger.conform(forecast.seeded_volume(t, planning))), slices)


def write_forecast_rebuild(t: Tables, store: FactStore) -> tuple[list[str], DataFrame]:
    """Rebuild the forecast of every planned version in the ledger; returns these versions and their owned budget months.

    Their forecast rows are replaced and their actual rows stay, but for budget months that a workbook loads anew.
    """
    rows, owners = forecast.planned_rows(Tables(t.spark, t.data_dir, **t.frames | {"plan_facts": store.read()}))
    rows = cut_lineage(rows)
    versions = _versions(rows)
    actual = store.read([(v,) for v in versions]).filter(F.col("forecast") == F.lit(False))
    store.replace_versions(actual.join(owners, budgets.OWNED, "left_anti").unionByName(rows), versions)
    return versions, owners


REBUILT_MEASURES = [
    "volume", "pieces", "drinks", "discs", *pricing.PRICED_COLUMNS, *costing.COSTED_COLUMNS, "discount3_eur", "ta_bdf_off_inv_tas",
    "discount4_fix", "list_fee", *loaders.AP_LABELS.values(), *M.WD_COLUMNS, *M.OSA_COLUMNS,
]


def forecast_rebuild_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A trial of the forecast rebuild: every row that it writes, read back from a copy of the ledger.

    These are the forecast rows of the rebuilt versions, and the actual rows that budget workbooks load for them.
    """
    t = Tables(spark, data_dir).with_budget_round()
    store = trial_ledger(spark, t.plan_facts)
    versions, owners = write_forecast_rebuild(t, store)
    rows = store.read([(v,) for v in versions])
    loaded = rows.filter(F.col("forecast") == F.lit(False)).join(owners, budgets.OWNED, "left_semi")
    keys = ["plan_version", "country", "period", "source_type", "forecast", "sku", "customer", "promo"]
    return rows.filter("forecast").unionByName(loaded).select(*keys, *[M.z(c).alias(c) for c in REBUILT_MEASURES])


def write_pricing(spark: SparkSession, data_dir: str, store: FactStore, source_types: Iterable[str] | None = None) -> int:
    """Price the forecast rows of each unlocked version in the ledger: all, or only those of the given source types."""
    t = Tables(spark, data_dir)
    runs = cut_lineage(R.unlocked_versions(t))
    slices = _slices(runs, source_types)
    priced = pricing.apply_pricing(store.read(slices), t.sku_master, t.price_lists, t.trade_terms, runs)
    return store.replace_slices(priced, slices)


def _slices(runs: DataFrame, source_types: Iterable[str] | None) -> list[tuple[str, ...]]:
    """The ledger partitions of a run frame's versions, or only those of the given source types."""
    return [(v,) if s is None else (v, s) for v in _versions(runs) for s in (source_types or [None])]


def write_repricing(t: Tables, store: FactStore, source_types: Iterable[str] = ("FCVolume",)) -> DataFrame:
    """Price and cost planned volume anew by the current rates; returns net sales and gross profit before and after.

    Only forecast rows of the given source types change, in unlocked versions; amounts that were loaded, such as the annual
    plan, budgets and deals, stay. One row per version, country, month and profit centre with forecast rows.
    """
    runs = cut_lineage(R.unlocked_versions(t))
    versions, slices = [(v,) for v in _versions(runs)], _slices(runs, source_types)
    keys = ["plan_version", "country", "period", "profit_center"]

    def profit(when: str) -> DataFrame:
        rows = M.with_subtotals(store.read(versions).filter(F.col("forecast")))
        sums = rows.groupBy("plan_version", "country", "period", "sku").agg(
            F.count(F.when(F.col("source_type").isin(*source_types), 1)).alias("repriced_rows"),
            *[F.sum(M.staged(m)).alias(f"{m}_{when}") for m in ("nos", "gp")],
        )
        totals = [c for c in sums.columns if c not in ("plan_version", "country", "period", "sku")]
        with_centre = sums.join(t.sku_master.select("sku", "profit_center"), "sku", "left")
        return with_centre.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in totals])

    before = cut_lineage(profit("before"))
    priced = pricing.apply_pricing(store.read(slices), t.sku_master, t.price_lists, t.trade_terms, runs)
    store.replace_slices(costing.apply_per_kg_costs(priced, t.cost_rates), slices)
    both = before.unionByName(profit("after").drop("repriced_rows"), allowMissingColumns=True)
    return both.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("repriced_rows", "nos_before", "nos_after", "gp_before", "gp_after")])


def reprice_planned_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """A trial of new prices, terms and cost rates on planned volume, in a copy of the ledger, and their effect on profit."""
    t = Tables(spark, data_dir)
    return write_repricing(t, trial_ledger(spark, t.plan_facts))


def write_rollover(
    t: Tables, source: str, version: str, from_period: int, store: FactStore, versions: VersionedStore, rates: dict[str, VersionedStore],
) -> None:
    """Open forecast ``version`` from ``source``: months before ``from_period`` are actual, later ones carry the forecast over.

    The version is added to ``versions``, unlocked, and gets the prices, trade terms and cost rates of its source from its
    first month on; ``rates`` holds the store of each of these tables by its name. A version that exists is refused.
    """
    known = {r["plan_version"]: r for r in t.plan_versions.collect()}
    if version in known or any(v == version for v, *_ in versions.files()):
        raise ValueError(f"plan version {version} exists")
    start, end = known[source]["from_period"], known[source]["to_period"]
    if not start <= from_period <= end:
        raise ValueError(f"{from_period} is no month of {source}, which runs from {start} to {end}")
    rename = {"plan_version": F.lit(version)}
    store.replace_versions(forecast.rolled_over(t.plan_facts, source, from_period, end).withColumns(rename), [version])
    for name, rate_store in rates.items():
        table = getattr(t, name).filter((F.col("plan_version") == source) & (F.col("period") >= from_period))
        rate_store.replace_versions(table.withColumns(rename), [version])
    row = [(version, from_period, end, "n", "FORECAST")]
    versions.replace_versions(t.spark.createDataFrame(row, TABLES["plan_versions"]), [version])


def forecast_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """A trial of opening the next forecast from the version closed last, in a copy of the ledger, summed by month and source type.

    The new version starts with the month after the closed one, or with its source's first month if that is later.
    """
    t = Tables(spark, data_dir)
    close = R.month_close_runs(t).orderBy(F.col("period").desc(), F.col("workbook").desc()).first()
    source, end = close.plan_version, t.plan_versions.filter(F.col("plan_version") == close.plan_version).first()["to_period"]
    following = close.period + 1 if close.period % 100 < 12 else close.period + 89
    start = min(max(close.v_from, following), end)
    version = f"{source}-{start}"
    folder = shared_folder(spark, "trial-rollover")
    store = trial_ledger(spark, t.plan_facts)
    rates = {n: VersionedStore(spark, f"{folder}/{n}", TABLES[n]) for n in ("price_lists", "trade_terms", "cost_rates")}
    write_rollover(t, source, version, start, store, VersionedStore(spark, f"{folder}/plan_versions", TABLES["plan_versions"]), rates)
    return M.with_subtotals(store.read([(version,)])).groupBy(
        "plan_version", F.lit(source).alias("source_version"), F.lit(start).alias("from_period"), "country", "period", "source_type", "forecast",
    ).agg(
        F.count(F.lit(1)).alias("ledger_rows"), F.sum(M.z("volume")).alias("volume"), *[F.sum(M.staged(m)).alias(m) for m in ("nos", "ebit")]
    )


def write_costing(spark: SparkSession, data_dir: str, store: FactStore) -> int:
    """Cost every forecast row of each unlocked version, replace its absolute adjustments, and store it."""
    t = Tables(spark, data_dir, plan_facts=store.read())
    runs = forecast.costing_runs(t)
    versions = _versions(runs)
    current = t.plan_facts.filter(F.col("plan_version").isin(versions))
    return store.replace_versions(costing.apply_costing(current, t.cost_rates, runs), versions)
