"""The drop folder's ledger. All files here are made up for the tests."""

import os

from pyspark.sql import functions as F

from ossmill.plans.layers import Workspace
from ossmill.sources.shared_files import new_empty_files
from ossmill.streaming import landing_zone as zone


def _put(folder, path, content):
    target = os.path.join(folder, path.lstrip("/"))
    os.makedirs(os.path.dirname(target), exist_ok=True)
    with open(target, "wb") as out:
        out.write(content)


def _ledger(df):
    return {(r["kind"], r["path"]): (r["size_bytes"], r["records"], r["rejected"]) for r in df.collect()}


def test_every_file_lands_once_with_its_figures(spark):
    ws = Workspace(spark, label="test-zone")
    drop = ws.path("drop")
    files = {
        ("XML", "legacy/a.xml"): (b"<alarms><alarm><alarm_id>1</alarm_id></alarm><alarm/></alarms>", 2, 0),
        ("XML", "legacy/none.xml"): (b"<alarms/>", 0, 0),
        ("XML", "legacy/cut.xml"): (b"<alarms><alarm><alarm_id>1</ala", 0, 1),
        ("XML", "legacy/two roots.xml"): (b"<alarms/><alarms/>", 0, 1),
        ("XML", "legacy/empty.xml"): (b"", 0, 1),
        ("JSON", "provisioning/d/a.json"): (b'{"service_id": 1}\n\n[{"service_id": 2}]\n{"service_id": 3, "shelf": "x"}\n', 2, 2),
        ("JSON", "provisioning/d/open end.json"): (b'{"service_id": 4}\n{"service', 1, 1),
        ("JSON", "provisioning/d/bytes.json"): (b'{"plan_name": "\xff\xfe"}\r\n7', 1, 1),
        ("BACKUP", "/backups/NE-1/20260601-1.cfg"): (b"hostname \xff", 1, 0),
        ("BACKUP", "/backups/NE-1/20260602-1.cfg"): (b"", 1, 0),
    }
    for (_, path), (content, _, _) in files.items():
        _put(drop, path, content)
    expected = {k: (len(c), good, bad) for k, (c, good, bad) in files.items()}
    assert _ledger(zone.land_drop_folder(ws, drop, max_files_per_trigger=2)) == expected

    # A later run takes new files only, and a field that is new reads as NULL in older lines.
    _put(drop, "legacy/b.xml", b"<alarms><alarm/></alarms>")
    _put(drop, "/backups/NE-2/20260602-1.cfg", b"")
    expected |= {("XML", "legacy/b.xml"): (25, 1, 0), ("BACKUP", "/backups/NE-2/20260602-1.cfg"): (0, 1, 0)}
    for _ in range(2):
        again = Workspace(spark, root=ws.root)
        assert _ledger(zone.land_drop_folder(again, drop)) == expected
        assert again.table(zone.LEDGER).count() == len(expected)
    shelves = {r["service_id"]: r["shelf"] for r in again.table("bronze.provisioning_events").where("service_id > 0").collect()}
    assert shelves == {1: None, 3: "x", 4: None}
    assert again.table("bronze.device_files").count() == 3


def test_a_stop_between_table_and_ledger_loses_and_repeats_nothing(spark, monkeypatch):
    ws = Workspace(spark, label="test-zone-stop")
    drop = ws.path("drop")
    for i in range(3):
        _put(drop, f"legacy/{i}.xml", b"<alarms><alarm/><alarm/></alarms>")
    finish = zone.StreamBatch.finish
    monkeypatch.setattr(zone.StreamBatch, "finish", lambda self: 1 / 0)
    try:
        zone.land_drop_folder(ws, drop)
        raise AssertionError("the run should have stopped")
    except Exception as stop:
        assert "ZeroDivisionError" in str(stop)
    monkeypatch.setattr(zone.StreamBatch, "finish", finish)
    ledger = _ledger(zone.land_drop_folder(Workspace(spark, root=ws.root), drop))
    assert len(ledger) == 3 and set(ledger.values()) == {(33, 2, 0)}
    assert ws.table("bronze.network_events_xml").count() == 6


def test_an_empty_drop_folder_has_an_empty_ledger(spark):
    ws = Workspace(spark, label="test-zone-empty")
    assert zone.land_drop_folder(ws, ws.path("drop")).collect() == []


def test_a_batch_of_many_files_is_read_in_few_tasks(spark):
    ws = Workspace(spark, label="test-zone-many")
    drop = ws.path("drop")
    for i in range(60):
        _put(drop, f"legacy/d/{i} +%41é.xml", b"<alarms><alarm/></alarms>" if i % 3 else b"")
    ledger = _ledger(zone.land_drop_folder(ws, drop))
    assert ledger == {("XML", f"legacy/d/{i} +%41é.xml"): (25, 1, 0) if i % 3 else (0, 0, 1) for i in range(60)}
    # One file of a table for each core and batch, not one for each few files that landed.
    files = ws.table("bronze.network_events_xml").select("_metadata.file_path").distinct().count()
    assert files <= 2 * spark.sparkContext.defaultParallelism
    # Files that are in the ledger are not looked at again, one by one.
    entered = ws.table(zone.LEDGER).select(F.concat(F.lit(f"file:{drop}/"), "path").alias("path"))
    assert new_empty_files(spark, drop, entered) == []
    assert len(new_empty_files(spark, drop, entered.where("size_bytes > 0"))) == 20
