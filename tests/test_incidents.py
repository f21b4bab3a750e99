"""Configuration compliance and the incident timeline against plain Python."""

import bisect
import datetime as dt
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ossmill.jobs import alarms, inventory_ops, network
from ossmill.operators.compliance import config_compliance, config_entries
from tests.conftest import SF


def entries(text):
    section, found = "", set()
    for line in (part.rstrip(" \t\r") for part in text.split("\n")):
        if line and line[0] in " \t":
            found.add(f"{section}\n{line}")
        elif line:
            section = line
            found.add(f"\n{line}")
    return found


def test_entries_of_odd_texts(spark):
    texts = ["", "\n \r\n", "  a\n\tb\nc\n  a\n  a\n\n  d \t\r\ne\u2028\n f \u2028", "x", "x\nx\n y\nz\n y", " only"]
    got = spark.createDataFrame([(t,) for t in texts], "text string").select("text", config_entries(F.col("text")).alias("e")).collect()
    for row in got:
        assert len(row.e) == len(set(row.e)) and set(row.e) == entries(row.text)


def test_config_compliance(spark):
    types = {r.element_id: r.element_type for r in network.network_inventory(spark, SF).collect()}
    last = {}
    for r in pq.read_table(os.path.join(SF, "device_files.parquet")).to_pylist():
        device = re.match("/backups/([^/]+)", r["path"])[1]
        if device in types:
            own = (r["modification_time"], r["path"], r["content"].decode("utf-8", "replace"))
            last[device] = max(last.get(device, own), own)
    last = {device: entries(file[2]) for device, file in last.items()}
    having, devices = defaultdict(Counter), Counter()
    for device, found in last.items():
        devices[types[device]] += 1
        having[types[device]].update(found)
    want = {}
    for device, found in last.items():
        kind = types[device]
        standard = {e for e, n in having[kind].items() if 100 * n >= 80 * devices[kind]}
        want[device] = (kind, len(standard), len(standard - found), sorted(standard - found, key=str.encode))
    got = {r[0]: tuple(r[1:]) for r in inventory_ops.config_compliance(spark, SF).collect()}
    assert got == want


def test_missing_lines(spark):
    # Made-up configurations: R4 lacks a line, and the last file of R5 is empty.
    full = b"ntp a\nif 1\n mtu 9000\nif 2\n mtu 9000\n"
    files = [(f"/backups/R{k}/1.cfg", dt.datetime(2026, 6, 1), full) for k in range(1, 11)]
    files += [("/backups/R4/2.cfg", dt.datetime(2026, 6, 2), b"ntp a\nif 2\n mtu 9000\nif 1\n mtu 1500\n"), ("/backups/R5/0.cfg", dt.datetime(2026, 6, 2), b""),
              ("/backups/S1/1.cfg", dt.datetime(2026, 6, 1), None), ("/backups/X/1.cfg", dt.datetime(2026, 6, 1), full)]
    inventory = spark.createDataFrame([*((f"R{k}", "router") for k in range(1, 12)), ("S1", "switch")], "element_id string, element_type string")
    backups = spark.createDataFrame(files, "path string, modification_time timestamp, content binary")
    got = {r.element_id: tuple(r[1:]) for r in config_compliance(backups, inventory).collect()}
    lines = ["\nif 1", "\nif 2", "\nntp a", "if 1\n mtu 9000", "if 2\n mtu 9000"]
    assert got == {f"R{k}": ("router", 5, 0, []) for k in (1, 2, 3, 6, 7, 8, 9, 10)} | {
        "R4": ("router", 5, 1, lines[3:4]), "R5": ("router", 5, 5, lines), "S1": ("switch", 0, 0, [])}


def test_incident_timeline(spark):
    regions = {r.element_id: r.region_id for r in network.network_inventory(spark, SF).collect()}
    events = [(r.equipment_id, r.timestamp, "ALARM", r.alarm_id, r.severity) for r in alarms.alarm_dedup(spark, SF).collect()]
    for r in pq.read_table(os.path.join(SF, "trouble_tickets.parquet")).to_pylist():
        day = r["created_date"]
        events.append((r["element_id"], day and dt.datetime(day.year, day.month, day.day), "TICKET", str(r["ticket_id"]), r["severity"]))
    changes = defaultdict(list)
    for r in inventory_ops.config_change_log(spark, SF).where("previous_path IS NOT NULL").collect():
        events.append((r.device, r.modification_time, "CONFIG", r.path, None))
        bisect.insort(changes[r.device], r.modification_time)
    want = Counter()
    for element, at, *rest in events:
        if element in regions and at is not None:
            earlier = changes[element][:bisect.bisect_right(changes[element], at)]
            want[(regions[element], element, at, *rest, earlier[-1] if earlier else None)] += 1
    assert Counter(map(tuple, inventory_ops.incident_timeline(spark, SF).collect())) == want

    first, last = dt.date(2026, 6, 20), dt.date(2026, 6, 29)
    part = Counter(map(tuple, inventory_ops.incident_timeline(spark, SF, region_id=10, first_date=first, last_date=last).collect()))
    assert part == Counter({r: n for r, n in want.items() if r[0] == 10 and first <= r[2].date() <= last})
    assert any(r[6] is not None and r[6].date() < first for r in part)
