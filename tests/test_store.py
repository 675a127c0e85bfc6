"""Writing closed months into a partitioned ledger: only touched versions change, reruns are idempotent."""

import os
import tempfile

from pyspark.sql import functions as F
from roastbook.sources.store import FactStore
from roastbook.sources.tables import Tables


def test_budget_and_sales_volume_writes_are_idempotent(spark, data_root):
    from roastbook.plans import writes
    from roastbook.sources.store import VersionedStore

    sf = os.path.join(data_root, "sf0.01")
    t = Tables(spark, sf)
    base = tempfile.mkdtemp(prefix="run-")
    store = FactStore(spark, os.path.join(base, "ledger"))
    store.create(t.plan_facts)
    before = store.read().count()
    runs = writes._runs(t, "ap_budget")
    versions = writes._versions(runs)
    assert versions
    n1 = writes.write_budget(spark, sf, store, "ap_budget")
    snap1 = sorted(map(tuple, store.read().collect()), key=repr)
    n2 = writes.write_budget(spark, sf, store, "ap_budget")
    snap2 = sorted(map(tuple, store.read().collect()), key=repr)
    assert n1 == n2 and snap1 == snap2
    loaded = writes.loaders.load_budget(t.sheet_cells, t.submissions, t.plan_versions, "ap_budget").count()
    assert store.read().filter(F.col("source_type") == "A&P AOP17").filter(
        F.col("plan_version").isin(versions)).count() >= loaded
    assert store.read().filter(~F.col("plan_version").isin(versions)).count() == (
        t.plan_facts.filter(~F.col("plan_version").isin(versions)).count())
    assert before == t.plan_facts.count()

    sales = VersionedStore(spark, os.path.join(base, "sales_volume"), writes.SALES_VOLUME)
    a = writes.write_sales_volume(spark, sf, sales)
    b = writes.write_sales_volume(spark, sf, sales)
    assert a == b == sales.read().count() > 0


def test_pricing_and_costing_writes_keep_row_counts_and_rerun_cleanly(spark, data_root):
    from roastbook.plans import writes

    sf = os.path.join(data_root, "sf0.001")
    t = Tables(spark, sf)
    store = FactStore(spark, os.path.join(tempfile.mkdtemp(prefix="run-"), "ledger"))
    store.create(t.plan_facts)
    n = store.read().count()
    writes.write_pricing(spark, sf, store)
    assert store.read().count() == n
    once = sorted(map(tuple, store.read().collect()), key=repr)
    writes.write_pricing(spark, sf, store)
    assert sorted(map(tuple, store.read().collect()), key=repr) == once
    writes.write_costing(spark, sf, store)
    first = sorted(map(tuple, store.read().collect()), key=repr)
    writes.write_costing(spark, sf, store)
    assert sorted(map(tuple, store.read().collect()), key=repr) == first


def test_version_filters_and_run_joins_prune_ledger_partitions(spark, data_root):
    from roastbook.plans import runs as R

    sf = os.path.join(data_root, "sf0.001")
    t = Tables(spark, sf)
    store = FactStore(spark, os.path.join(tempfile.mkdtemp(prefix="run-"), "ledger"))
    store.create(t.plan_facts)
    facts = store.read()
    static = facts.filter(F.col("plan_version") == "X").groupBy("period").count()
    assert "PartitionFilters: [isnotnull(plan_version" in static._jdf.queryExecution().executedPlan().toString()
    runs = R.month_close_runs(Tables(spark, sf, plan_facts=facts))
    dynamic = facts.join(runs.select("plan_version").distinct(), "plan_version", "left_semi").groupBy("period").count()
    dynamic.collect()
    assert "dynamicpruning" in dynamic._jdf.queryExecution().executedPlan().toString().lower()


def test_ledger_writes_do_not_sort_rows_by_partition(spark, monkeypatch):
    from pyspark.sql import DataFrameWriter

    from roastbook.sources import store as S

    limit = "spark.sql.maxConcurrentOutputFileWriters"
    before, seen, write = spark.conf.get(limit), [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *a, **k: (seen.append(spark.conf.get(limit)), write(self, *a, **k))[1])
    monkeypatch.setattr(S, "OPEN_FILES", 3)  # fewer than the partitions of one task, so that some rows are sorted after all
    rows = spark.range(400).select(
        F.when(F.col("id") % 7 > 0, F.concat(F.lit("V"), F.col("id") % 7)).alias("plan_version"),
        F.when(F.col("id") % 5 > 0, F.concat(F.lit("S"), F.col("id") % 5)).alias("source_type"),
        F.when(F.col("id") % 3 > 0, F.col("id").cast("string")).alias("sku"), (F.col("id") % 50).cast("double").alias("volume"),
    )
    rows = rows.union(rows.limit(20))
    read = lambda frame: sorted(map(tuple, frame.select(*rows.columns).collect()), key=repr)
    ledger = FactStore(spark, os.path.join(tempfile.mkdtemp(prefix="run-"), "ledger"))
    ledger.create(rows)
    assert read(ledger.read()) == read(rows)
    assert ledger.replace_versions(rows.filter("plan_version = 'V1' and volume < 9"), ["V1"]) > 0
    assert read(ledger.read()) == read(rows.filter("plan_version is null or plan_version <> 'V1' or volume < 9"))
    assert seen[:2] == ["3", "3"] and spark.conf.get(limit) == before
