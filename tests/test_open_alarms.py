"""The list of open alarms after every batch, whatever the order of arrival. The alarms are made up for the test."""

import datetime as dt
import json
import random

from ossmill.plans.layers import Workspace
from ossmill.streaming.alarms import MESSAGE_SCHEMA, message_stream
from ossmill.streaming.open_alarms import OPEN_VIEW, SEVERITIES, open_alarm_stream, open_alarms

T0 = dt.datetime(2026, 6, 10)


def still_open(alarms):
    groups = {}
    for alarm_id, severity, kind, equipment, minute in alarms:
        if equipment is not None and minute is not None:
            groups.setdefault((equipment, kind), []).append((minute, severity, alarm_id))
    for (equipment, kind), rows in groups.items():
        cleared = max((m for m, s, _ in rows if s == "CLEARED"), default=-1)
        left = [r for r in rows if r[1] != "CLEARED" and r[0] > cleared]
        if left:
            level = next((s for s in SEVERITIES if s in {r[1] for r in left}), None)
            first, last = (T0 + dt.timedelta(minutes=f(left, key=lambda r: r[0])[0]) for f in (min, max))
            yield equipment, kind, level, first, last, len({r[2] for r in left} - {None})


def test_list_is_current_after_every_batch(spark):
    r = random.Random(3)
    ws = Workspace(spark, label="test-open-alarms")
    folder, seen = ws.path("messages"), []

    def run():
        open_alarm_stream(message_stream(spark, folder), ws, buckets=2)
        return sorted(map(tuple, open_alarms(ws).collect()), key=str)

    for batch in range(3):
        alarms = [(r.choice([None, f"A{r.randrange(30)}"]), r.choice([*SEVERITIES, "CLEARED", "CLEARED", "odd", None]), r.choice([None, "LINK_DOWN", "CPU"]),
                   r.choice([None, "NE-1", "NE-2", "NE-3"]), r.choice([None, *range(40)])) for _ in range(12)]
        alarms += seen[:4]
        seen += alarms
        if batch == 2:  # everything but one late alarm is cleared
            alarms = [("C", "CLEARED", k, e, 50) for k in (None, "LINK_DOWN", "CPU") for e in ("NE-1", "NE-2", "NE-3")] + [("L", None, None, "NE-1", 60)]
            seen += alarms
        bodies = [json.dumps({"alarm_id": a, "severity": s, "alarm_type": k, "equipment_id": e, "details": "{}",
                              "timestamp": None if m is None else (T0 + dt.timedelta(minutes=m)).isoformat() + "Z"}).encode() for a, s, k, e, m in alarms]
        spark.createDataFrame([(0, k, T0, None, b) for k, b in enumerate(bodies)], MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        want = sorted(still_open(seen), key=str)
        assert run() == want
        assert sorted(map(tuple, spark.table(OPEN_VIEW).collect()), key=str) == want
    assert want == [("NE-1", None, None, T0 + dt.timedelta(minutes=60), T0 + dt.timedelta(minutes=60), 1)]

    # A stream that starts anew sends all messages again, which changes nothing.
    open_alarm_stream(message_stream(spark, folder), ws, buckets=2, checkpoint=ws.path("another-checkpoint"))
    assert sorted(map(tuple, open_alarms(ws).collect()), key=str) == want


def test_no_messages(spark):
    ws = Workspace(spark, label="test-open-alarms")
    spark.createDataFrame([], MESSAGE_SCHEMA).write.parquet(ws.path("messages"))
    open_alarm_stream(message_stream(spark, ws.path("messages")), ws)
    assert open_alarms(ws).collect() == []
