"""Sinks: compaction, extracts, merges and the run log.

Rows built in this file are made up for the tests.
"""

import datetime as dt
import os
import tempfile
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from ossmill.operators import migration as mig
from ossmill.operators.inventory import ELEMENT_COLUMNS
from ossmill.plans import exports as X
from ossmill.plans import tables as tbl
from ossmill.plans.layers import Workspace
from ossmill.plans.transport import OutboxTransport
from tests.conftest import SF


def _files_per_partition(path, col):
    out = {}
    for d in os.listdir(path):
        if d.startswith(f"{col}="):
            out[d] = len([f for f in os.listdir(os.path.join(path, d)) if f.endswith(".parquet")])
    return out


def test_compaction_keeps_rows_and_never_adds_files(spark):
    ws = Workspace(spark, label="test-compact")
    rows = spark.range(0, 5000).select(
        (F.col("id") % 7).cast("int").alias("day"), F.col("id"), F.sha2(F.col("id").cast("string"), 256).alias("pad")
    )
    ws.overwrite(rows.repartition(40), "bronze.scattered", ["day"])
    before = _files_per_partition(ws.location("bronze.scattered"), "day")
    counts = {r["day"]: r["row_count"] for r in tbl.compact_table(ws, "bronze.scattered", "day", target_bytes=64 * 1024).collect()}
    after = _files_per_partition(ws.location("bronze.scattered"), "day")
    assert counts == {d: len(range(d, 5000, 7)) for d in range(7)}
    assert all(after[p] <= before[p] for p in before) and sum(after.values()) < sum(before.values())
    assert sorted(ws.table("bronze.scattered").select("id").collect()) == sorted(rows.select("id").collect())


def test_extracts_read_back_equal(spark):
    folder = tempfile.mkdtemp(prefix="ossmill-extracts-")
    a = spark.range(10).withColumn("x", F.col("id") * 2)
    b = spark.createDataFrame([(1, "p"), (2, None)], "k int, v string")
    got = {r["extract"]: r["row_count"] for r in X.write_extracts(spark, folder, {"a": a, "b": b}).collect()}
    assert got == {"a": 10, "b": 2}
    X.write_extracts(spark, folder, {"a": a.limit(3)})
    assert spark.read.parquet(os.path.join(folder, "a")).count() == 3
    assert sorted(spark.read.parquet(os.path.join(folder, "b")).collect()) == sorted(b.collect())


def test_outbox_spreads_records_over_folders():
    folder = tempfile.mkdtemp(prefix="ossmill-outbox-")
    bodies = [f"record {k}".encode() for k in range(200)]
    assert {OutboxTransport(folder)("", b, {}, 1)[0] for b in bodies} == {201}
    assert {OutboxTransport(folder)("", b, {}, 1)[0] for b in bodies} == {200}
    files = [os.path.join(d, f) for d, _, names in os.walk(folder) for f in names]
    assert sorted(open(f, "rb").read() for f in files) == sorted(bodies)
    assert max(Counter(map(os.path.dirname, files)).values()) < 20


def test_crm_merge_is_idempotent_and_keeps_untouched(spark):
    ts = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    target = spark.createDataFrame(
        [("A1", 1, "old", None, None, None, None, Decimal("1.00"), 1, Decimal("2.00"), None),
         ("A2", 1, "dup", None, None, None, None, None, None, None, None),
         ("A3", 3, "untouched", None, None, None, None, None, None, None, None)],
        "account_id string, oss_customer_id__c long, name string, account_type__c string, customer_health__c string, "
        "churn_risk__c string, upsell_opportunity__c string, monthly_revenue__c decimal(14,2), active_services__c int, "
        "customer_lifetime_value__c decimal(16,2), last_sync_date__c timestamp",
    )
    export = spark.createDataFrame(
        [(1, "new", "SMB", "GOOD", "LOW", "HIGH", Decimal("5.00"), 2, Decimal("180.00"), ts),
         (2, "fresh", "SMB", "GOOD", "LOW", "HIGH", None, 0, None, ts)],
        "oss_customer_id__c long, name string, account_type__c string, customer_health__c string, churn_risk__c string, "
        "upsell_opportunity__c string, monthly_revenue__c decimal(38,2), active_services__c long, "
        "customer_lifetime_value__c decimal(38,2), last_sync_date__c timestamp",
    )
    once = X.crm_merge(target, export)
    twice = X.crm_merge(once, export)
    assert sorted(once.collect(), key=str) == sorted(twice.collect(), key=str)
    by_account = {r["account_id"]: r for r in once.collect()}
    assert by_account["A1"]["name"] == "new" and by_account["A2"]["name"] == "new"
    assert by_account["A3"]["name"] == "untouched"
    assert [r for r in once.collect() if r["oss_customer_id__c"] == 2][0]["name"] == "fresh"


def test_live_copy_sync_converges_and_is_idempotent(spark):
    old = spark.read.parquet(os.path.join(SF, "elements_prior.parquet")).select(*ELEMENT_COLUMNS)
    new = spark.read.parquet(os.path.join(SF, "network_elements.parquet")).select(*ELEMENT_COLUMNS)
    once = mig.apply_changes(old, new, mig.snapshot_diff(old, new, "element_id"), "element_id")
    want = new.where(F.col("element_id").isNotNull()).distinct()
    assert once.exceptAll(want).isEmpty() and want.exceptAll(once).isEmpty()
    twice = mig.apply_changes(once, new, mig.snapshot_diff(once, new, "element_id"), "element_id")
    assert twice.exceptAll(once).isEmpty() and once.exceptAll(twice).isEmpty()
    assert mig.snapshot_diff(once, new, "element_id").isEmpty()
