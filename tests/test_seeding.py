"""A new version's product volume, its stored keys, and its place in the ledger."""

import os

from pyspark.sql import functions as F

from roastbook.plans import writes
from roastbook.sources.store import VersionedStore, trial_ledger
from roastbook.sources.tables import Tables


def test_seeded_forecast_replaces_forecast_rows_only(spark, data_root, tmp_path):
    sf = os.path.join(data_root, "sf0.001")
    store = trial_ledger(spark, Tables(spark, sf).plan_facts)
    reference = VersionedStore(spark, f"{tmp_path}/reference", writes.REFERENCE_VOLUME)
    keys = VersionedStore(spark, f"{tmp_path}/keys", writes.SPLIT_KEYS)
    before, files = store.read(), store.files()
    actual = before.filter("not forecast").groupBy("plan_version").count().collect()
    written = writes.write_seeded_forecast(spark, sf, store, reference, keys)
    assert written == writes.write_seeded_forecast(spark, sf, store, reference, keys) > 0
    versions = [r.plan_version for r in keys.read().select("plan_version").distinct().collect()]
    assert versions == [r.plan_version for r in reference.read().select("plan_version").distinct().collect()] and len(versions) == 1
    after = store.read()
    assert sorted(after.filter("not forecast").groupBy("plan_version").count().collect()) == sorted(actual)
    planned = after.filter(F.col("forecast") & F.col("plan_version").isin(versions))
    assert {r.source_type for r in planned.select("source_type").distinct().collect()} == {"FCVolume"}
    assert all(store.files()[k] == f for k, f in files.items() if k[0] not in versions)
    groups = keys.read().groupBy("customer", "sales_planning").agg(F.sum("key_percent").alias("s"))
    assert groups.filter("s != 100").count() == 0
