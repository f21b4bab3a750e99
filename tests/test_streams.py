"""Stream jobs over files that arrive in steps, with restarts in between.

The alarm messages and provisioning lines here are made up for the tests.
"""

import datetime as dt
import json
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from ossmill.functions.parsing import BRONZE_ALARM_COLUMNS
from ossmill.jobs import alarms as jobs
from ossmill.operators import alarms as A
from ossmill.operators import services as S
from ossmill.plans.layers import Workspace
from ossmill.plans.tables import compact_table
from ossmill.streaming import alarms as streams

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 6, 10, 12, 0, tzinfo=UTC)


def _messages(spark, items):
    rows = []
    for part, seq, enq, body in items:
        rows.append((part, seq, enq, None, None if body is None else json.dumps(body).encode()))
    return spark.createDataFrame(rows, streams.MESSAGE_SCHEMA)


def _body(aid, equip="NE-1", ts=T0, severity="MINOR"):
    return {"alarm_id": aid, "severity": severity, "alarm_type": "LINK_DOWN", "equipment_id": equip,
            "timestamp": ts.strftime("%Y-%m-%dT%H:%M:%S.%fZ"), "details": '{"value":2}'}


def _drop(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_landing_restart_appends_each_message_once(spark):
    ws = Workspace(spark, label="test-landing")
    folder = ws.path("landing")
    ck = ws.checkpoint("landing")
    first = _messages(spark, [(0, 1, T0, _body("A1")), (0, 2, T0, _body("A2")), (0, 2, T0, _body("A2"))])
    second = _messages(spark, [(1, 1, T0 + dt.timedelta(days=1), _body("A1")), (1, 2, T0, None)])
    _drop(first, folder)
    streams.land_alarms(streams.message_stream(spark, folder), ws, checkpoint=ck)
    assert ws.table("bronze.network_events").count() == 3
    _drop(second, folder)
    streams.land_alarms(streams.message_stream(spark, folder), ws, checkpoint=ck)
    streams.land_alarms(streams.message_stream(spark, folder), ws, checkpoint=ck)
    landed = ws.table("bronze.network_events").select(*BRONZE_ALARM_COLUMNS)
    expected = A.bronze_alarms(first.unionByName(second))
    assert sorted(landed.collect(), key=str) == sorted(expected.collect(), key=str)


def test_dedup_stream_keeps_first_delivery_across_batches(spark):
    ws = Workspace(spark, label="test-dedup")
    folder = ws.path("landing")
    ck = ws.checkpoint("dedup")
    _drop(_messages(spark, [(0, 1, T0, _body("A1")), (0, 2, T0 + dt.timedelta(minutes=1), _body("A1")), (0, 3, T0, _body(None))]), folder)
    streams.dedup_alarm_stream(streams.message_stream(spark, folder), ws, checkpoint=ck)
    _drop(_messages(spark, [(0, 4, T0 + dt.timedelta(hours=2), _body("A1")), (0, 5, T0 + dt.timedelta(hours=2), _body("A2")), (0, 6, T0, _body(None))]), folder)
    streams.dedup_alarm_stream(streams.message_stream(spark, folder), ws, checkpoint=ck)
    streams.dedup_alarm_stream(streams.message_stream(spark, folder), ws, checkpoint=ck)
    got = ws.table("silver.network_events_dedup").select("alarm_id", "ingestion_time").collect()
    ids = sorted((r["alarm_id"] or "") for r in got)
    assert ids == ["", "", "A1", "A2"]
    a1 = [r for r in got if r["alarm_id"] == "A1"][0]
    assert a1["ingestion_time"].timestamp() == T0.timestamp()


def test_dedup_stream_prefers_the_earliest_delivery_of_any_batch(spark):
    ws = Workspace(spark, label="test-dedup-late")
    folder, ck, hour = ws.path("landing"), ws.checkpoint("dedup"), dt.timedelta(hours=1)
    deliveries = [[("A1", 5), ("A2", 5), (None, 5)], [("A1", 2), ("A2", 7), ("A3", 2)], [("A1", 3), ("A3", -30)], [("A1", 1)]]
    for at, batch in enumerate(deliveries):
        _drop(_messages(spark, [(at, i, T0 + h * hour, _body(a)) for i, (a, h) in enumerate(batch)]), folder)
        streams.dedup_alarm_stream(streams.message_stream(spark, folder), ws, checkpoint=ck)
    got = ws.table("silver.network_events_dedup").select("alarm_id", "ingestion_time").collect()
    assert sorted((r[0] or "", (r[1].timestamp() - T0.timestamp()) / 3600) for r in got) == [("", 5), ("A1", 1), ("A2", 5), ("A3", -30)]


def test_landing_leaves_a_compacted_table_compacted(spark):
    ws = Workspace(spark, label="test-compacted")
    folder, ck, name = ws.path("landing"), ws.checkpoint("landing"), "bronze.network_events"
    for n in range(3):
        _drop(_messages(spark, [(n, i, T0, _body(f"A{n}{i}")) for i in range(5)]), folder)
        streams.land_alarms(streams.message_stream(spark, folder), ws, checkpoint=ck)
    compact_table(ws, name, "ingestion_date")
    files = {r[0] for r in ws.table(name).select("_metadata.file_path").distinct().collect()}
    assert len(files) == 1
    _drop(_messages(spark, [(9, 1, T0, _body("B"))]), folder)
    streams.land_alarms(streams.message_stream(spark, folder), ws, checkpoint=ck)
    after = {r[0] for r in ws.table(name).select("_metadata.file_path").distinct().collect()}
    assert files < after and len(after) == 2 and ws.table(name).count() == 16 == spark.table(name).count()


def test_dedup_stream_remembers_ids_for_a_batch_of_many_days(spark):
    ws = Workspace(spark, label="test-dedup-days")
    folder, ck, day = ws.path("landing"), ws.checkpoint("dedup"), dt.timedelta(days=1)
    _drop(_messages(spark, [(0, 1, T0, _body("A1"))]), folder)
    streams.dedup_alarm_stream(streams.message_stream(spark, folder), ws, checkpoint=ck)
    _drop(_messages(spark, [(0, 2, T0 + day, _body("A1")), (0, 3, T0 + 9 * day, _body("A2"))]), folder)
    streams.dedup_alarm_stream(streams.message_stream(spark, folder), ws, checkpoint=ck)
    assert sorted(r["alarm_id"] for r in ws.table("silver.network_events_dedup").collect()) == ["A1", "A2"]


def test_window_counts_stream_equals_batch_grouping(spark):
    ws = Workspace(spark, label="test-windows")
    folder = ws.path("landing")
    ck = ws.checkpoint("windows")
    m = dt.timedelta(minutes=1)
    b1 = _messages(spark, [(0, i, T0 + i * m, _body(f"A{i}", ts=T0 + i * m, severity="CRITICAL" if i % 3 == 0 else "MINOR")) for i in range(12)])
    b2 = _messages(spark, [(0, 20 + i, T0 + 20 * m, _body(f"B{i}", ts=T0 + (i % 7) * m)) for i in range(9)])
    _drop(b1, folder)
    streams.window_count_stream(streams.message_stream(spark, folder), ws, checkpoint=ck)
    _drop(b2, folder)
    streams.window_count_stream(streams.message_stream(spark, folder), ws, checkpoint=ck)
    streams.window_count_stream(streams.message_stream(spark, folder), ws, checkpoint=ck)
    alarms = A.bronze_alarms(b1.unionByName(b2))
    batch = alarms.groupBy("equipment_id", F.window("timestamp", "5 minutes").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("alarms"), F.count_if(F.col("severity") == "CRITICAL").alias("critical_alarms")
    )
    got = ws.table("gold.alarm_window_counts").select("equipment_id", "window_start", "alarms", "critical_alarms")
    assert sorted(got.collect()) == sorted(batch.collect())


def test_stream_jobs_read_a_table_of_one_file_or_of_many(spark):
    ws = Workspace(spark, label="test-places")
    rows = [(0, i, T0, _body(f"A{i}")) for i in range(4)]
    spark.createDataFrame([("NE-1", 1, "h", "ip", "ACTIVE")], "element_id string, region_id int, hostname string, ip_address string, operational_status string").write.parquet(
        ws.path("many", "network_elements.parquet"))
    for half in (rows[:2], rows[2:]):
        _drop(_messages(spark, half), ws.path("many", "alarm_messages.parquet"))
    _drop(_messages(spark, rows), ws.path("staged"))
    single = next(f for f in os.listdir(ws.path("staged")) if f.endswith(".parquet"))
    os.makedirs(ws.path("one"))
    shutil.copy(ws.path("staged", single), ws.path("one", "alarm_messages.parquet"))
    assert [tuple(r)[3:] for r in jobs.alarm_window_counts_stream(spark, ws.path("many")).collect()] == [(4, 0)]
    assert jobs.alarm_enrichment_stream(spark, ws.path("many")).where("hostname = 'h'").count() == 4
    for place in ("many", "one"):
        assert jobs.bronze_alarms(spark, ws.path(place)).count() == 4


def test_window_counts_of_no_alarms_are_an_empty_table(spark):
    ws = Workspace(spark, label="test-no-windows")
    _drop(_messages(spark, []), ws.path("landing"))
    for _ in range(2):
        streams.window_count_stream(streams.message_stream(spark, ws.path("landing")), ws)
        assert ws.table("gold.alarm_window_counts").count() == 0


def test_enrichment_stream_restart_lands_each_alarm_once(spark):
    from ossmill.operators import network as N

    ws = Workspace(spark, label="test-enrich")
    folder = ws.path("landing")
    ck = ws.checkpoint("enrich")
    elements = spark.createDataFrame(
        [("NE-1", 1, "h", "ip", "ACTIVE"), ("NE-1", 2, "h2", "ip", "DOWN"), ("NE-2", 3, None, None, None)],
        "element_id string, region_id int, hostname string, ip_address string, operational_status string",
    )
    first = _messages(spark, [(0, i, T0, _body(f"A{i}", equip="NE-1" if i % 3 else "NE-2")) for i in range(9)])
    second = _messages(spark, [(0, 20, T0, _body("B1", equip="NE-9")), (0, 21, T0, None)])
    _drop(first, folder)
    streams.enrichment_stream(streams.message_stream(spark, folder), elements, ws, checkpoint=ck)
    _drop(second, folder)
    streams.enrichment_stream(streams.message_stream(spark, folder), elements, ws, checkpoint=ck)
    streams.enrichment_stream(streams.message_stream(spark, folder), elements, ws, checkpoint=ck)
    got = ws.table("silver.network_events_enriched").select(*N.ENRICHED_COLUMNS)
    want = N.network_events_enriched(A.bronze_alarms(first.unionByName(second)), elements, hot=[])
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    assert got.count() == 6 * 2 + 3 + 2


def test_restart_in_a_new_workspace_keeps_stream_state(spark):
    root = tempfile.mkdtemp(prefix="ossmill-root-")
    folder = os.path.join(root, "landing")
    ck = os.path.join(root, "_checkpoints", "windows")
    m = dt.timedelta(minutes=1)
    b1 = _messages(spark, [(0, i, T0 + i * m, _body(f"A{i}", ts=T0 + i * m)) for i in range(6)])
    b2 = _messages(spark, [(0, 10 + i, T0, _body(f"B{i}", ts=T0 + i * m)) for i in range(4)])
    _drop(b1, folder)
    streams.window_count_stream(streams.message_stream(spark, folder), Workspace(spark, root=root), checkpoint=ck)
    _drop(b2, folder)
    again = Workspace(spark, root=root)
    streams.window_count_stream(streams.message_stream(spark, folder), again, checkpoint=ck)
    got = again.table("gold.alarm_window_counts").agg(F.sum("alarms")).first()[0]
    assert got == 10
