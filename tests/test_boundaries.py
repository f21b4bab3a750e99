"""Threshold, NULL and edge cases on small rows built here.

All rows in this file are made up for the tests.
"""

import datetime as dt
import json
import random
import re
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from ossmill.functions.parsing import BRONZE_ALARM_COLUMNS, alarm_value, parse_alarm_body
from ossmill.functions.timecols import parse_iso_timestamp
from ossmill.operators import alarms as A
from ossmill.operators import customers as C
from ossmill.operators import inventory as I
from ossmill.operators import network as N
from ossmill.operators import services as S
from ossmill.operators.quantiles import lower_median
from ossmill.operators.sequence import with_previous_value, with_trailing_count
from ossmill.plans import exports as X
from ossmill.plans.layers import Workspace
from ossmill.plans.merge import replace_partitions, touched_partitions
from ossmill.sources import jdbc, shared_files

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 6, 10, 12, 0, tzinfo=UTC)

ELEMENT_SCHEMA = (
    "element_id string, region_id int, hostname string, ip_address string, operational_status string, "
    "element_type string, vendor string, model string, site_code string, installed_date date, updated_at timestamp"
)
CIRCUIT_SCHEMA = (
    "circuit_id long, source_element_id string, target_element_id string, circuit_type string, "
    "bandwidth_mbps long, circuit_status string, provisioned_date date"
)
ALARM_SCHEMA = (
    "alarm_id string, severity string, alarm_type string, equipment_id string, timestamp timestamp, "
    "details string, ingestion_time timestamp, ingestion_date date"
)


def element(eid, status="ACTIVE", host="h", ip="1.1.1.1", region=1, updated=T0):
    return (eid, region, host, ip, status, "router", "v", "m", "S", dt.date(2020, 1, 1), updated)


def alarm(aid, equip, ts=T0, severity="MINOR", alarm_type="LINK_DOWN", details='{"value":1}'):
    return (aid, severity, alarm_type, equip, ts, details, ts + dt.timedelta(minutes=5), (ts + dt.timedelta(minutes=5)).date())


def test_inventory_dedup_status_and_quality(spark):
    elements = spark.createDataFrame(
        [
            element("NE-1", updated=T0),
            element("NE-1", status="DOWN", updated=T0 - dt.timedelta(days=1)),
            element("NE-2", status=None, host="", ip=None),
            element("NE-3", status="active", host=None, ip=None),
            element("NE-4", status="MAINTENANCE"),
            element(None),
            element("NE-5", region=None),
        ],
        ELEMENT_SCHEMA,
    )
    circuits = spark.createDataFrame(
        [(7, "NE-1", "NE-2", "MPLS", 10, "IN_SERVICE", None), (3, "NE-1", "NE-3", "MPLS", 10, "IN_SERVICE", None)],
        CIRCUIT_SCHEMA,
    )
    got = {r["element_id"]: r for r in I.network_inventory(elements, circuits).collect()}
    assert set(got) == {"NE-1", "NE-2", "NE-3", "NE-4"}
    assert got["NE-1"]["circuit_id"] == 3 and got["NE-1"]["operational_status"] == "ACTIVE"
    assert got["NE-2"]["network_status"] == "UNAVAILABLE" and got["NE-2"]["data_quality_score"] == 80
    assert got["NE-3"]["network_status"] == "UNAVAILABLE" and got["NE-3"]["data_quality_score"] == 50
    assert got["NE-4"]["network_status"] == "LIMITED" and got["NE-4"]["circuit_id"] is None


def test_health_score_thresholds(spark):
    rows, elements = [], []
    cases = {"E05": (5, 0), "E06": (6, 0), "E10": (10, 0), "E11": (11, 0), "E20": (20, 0), "E21": (21, 0), "C5": (6, 5), "C6": (6, 6)}
    for eid, (n, crit) in cases.items():
        elements.append(element(eid))
        for i in range(n):
            rows.append(alarm(f"{eid}-{i}", eid, severity="CRITICAL" if i < crit else "MINOR"))
    elements.append(element("QUIET"))
    rows.append(alarm(None, "E05", severity="CRITICAL"))
    rows.append(alarm("X", "UNKNOWN"))
    el = spark.createDataFrame(elements, ELEMENT_SCHEMA)
    al = spark.createDataFrame(rows, ALARM_SCHEMA)
    inv = I.network_inventory(el, spark.createDataFrame([], CIRCUIT_SCHEMA))
    got = {r["element_id"]: r for r in N.network_performance_metrics(inv, al, el).collect()}
    scores = {k: got[k]["network_health_score"] for k in cases}
    assert scores == {"E05": 100, "E06": 75, "E10": 75, "E11": 50, "E20": 50, "E21": 25, "C5": 75, "C6": 0}
    assert (got["E05"]["alarm_count"], got["E05"]["critical_alarms"]) == (5, 1)
    q = got["QUIET"]
    assert (q["alarm_count"], q["critical_alarms"], q["avg_performance_value"], q["last_event_time"], q["event_category_count"], q["network_health_score"]) == (0, 0, None, None, 0, 100)
    assert "UNKNOWN" not in got
    enriched = N.network_events_enriched(al, el)
    assert enriched.where(F.col("equipment_id") == "UNKNOWN").count() == 1


def test_repeated_element_rows_repeat_alarms(spark):
    el = spark.createDataFrame([element("NE-1"), element("NE-1", status="DOWN")], ELEMENT_SCHEMA)
    al = spark.createDataFrame([alarm("A1", "NE-1"), alarm("A2", "NE-1", alarm_type="CPU_UTILIZATION")], ALARM_SCHEMA)
    assert N.network_events_enriched(al, el).count() == 4
    inv = I.network_inventory(el, spark.createDataFrame([], CIRCUIT_SCHEMA))
    m = N.network_performance_metrics(inv, al, el).collect()[0]
    assert (m["alarm_count"], m["event_category_count"], m["avg_performance_value"]) == (4, 2, 1.0)
    pivot = N.alarm_category_pivot(al, el).collect()[0]
    assert (pivot["connectivity"], pivot["performance"], pivot["total"]) == (2, 2, 4)


def test_message_parsing_edges(spark):
    late = dt.datetime(2026, 6, 10, 23, 58, tzinfo=UTC)
    good = json.dumps({"alarm_id": "A", "severity": "MINOR", "alarm_type": "LINK_DOWN", "equipment_id": "NE-1",
                       "timestamp": "2026-06-10T23:58:00Z", "details": "{}", "vendor_ext": {"x": [1]}}).encode()
    offset = json.dumps({"alarm_id": "B", "timestamp": "2026-06-10 10:00:00+02:00"}).encode()
    naive = json.dumps({"alarm_id": "C", "timestamp": "2026-06-10 10:00:00"}).encode()
    bad_ts = json.dumps({"alarm_id": "D", "timestamp": "n/a"}).encode()
    msgs = spark.createDataFrame(
        [(good, late + dt.timedelta(minutes=5)), (b"{oops", T0), (None, T0), (b"", T0), (b"\xff\xfe{}", T0),
         (b'{"alarm_id":"E","sev', T0), (b"[1, 2]", T0), (offset, T0), (naive, T0), (bad_ts, T0)],
        "body binary, enqueued_time timestamp",
    )
    got = A.bronze_alarms(msgs).collect()
    assert len(got) == 10
    by_id = {r["alarm_id"]: r for r in got if r["alarm_id"]}
    assert set(by_id) == {"A", "B", "C", "D"}
    assert by_id["A"]["ingestion_date"] == dt.date(2026, 6, 11)
    ts = {r["alarm_id"]: r["timestamp"] for r in A.bronze_alarms(msgs).select("alarm_id", F.unix_micros("timestamp").alias("timestamp")).collect()}
    assert ts["B"] == int(dt.datetime(2026, 6, 10, 8, tzinfo=UTC).timestamp()) * 1_000_000
    assert ts["C"] == int(dt.datetime(2026, 6, 10, 10, tzinfo=UTC).timestamp()) * 1_000_000
    assert ts["D"] is None
    assert sum(1 for r in got if all(r[c] is None for c in ("alarm_id", "severity", "alarm_type", "equipment_id", "timestamp", "details"))) == 6


CUSTOMER_SCHEMA = "customer_id long, customer_name string, account_type string"
SERVICE_SCHEMA = "service_id long, customer_id long, service_status string, service_price decimal(12,2)"
TICKET_SCHEMA = "ticket_id long, customer_id long, severity string, created_date date"


def _customer_case(spark):
    customers = spark.createDataFrame([(1, "One", "SMB"), (2, "Empty", None)], CUSTOMER_SCHEMA)
    services = spark.createDataFrame(
        [(10, 1, "ACTIVE", Decimal("10")), (11, 1, "ACTIVE", Decimal("20")), (12, 1, "TERMINATED", Decimal("20")),
         (13, None, "ACTIVE", Decimal("5")), (14, 99, "ACTIVE", Decimal("5"))],
        SERVICE_SCHEMA,
    )
    tickets = spark.createDataFrame(
        [(20, 1, "CRITICAL", dt.date(2026, 6, 1)), (21, 1, "CRITICAL", dt.date(2026, 6, 2)),
         (22, 1, "critical", dt.date(2026, 6, 3)), (23, 1, None, None)],
        TICKET_SCHEMA,
    )
    return customers, services, tickets


def test_customer_counts_true_and_joined(spark):
    customers, services, tickets = _customer_case(spark)
    true = {r["customer_id"]: r for r in C.customer_360(customers, services, tickets).collect()}
    assert [true[1][c] for c in ("service_count", "active_services", "ticket_count", "critical_tickets", "customer_health")] == [3, 2, 4, 2, "GOOD"]
    assert true[1]["last_ticket_date"] == dt.date(2026, 6, 3)
    assert [true[2][c] for c in ("service_count", "ticket_count", "last_ticket_date", "customer_health")] == [0, 0, None, "GOOD"]
    ins = {r["customer_id"]: r for r in C.customer_insights(customers, services, tickets).collect()}
    one = ins[1]
    assert (one["total_monthly_revenue"], one["total_services"], one["total_active_services"], one["top_service_rank"]) == (Decimal("100.00"), 3, 2, 2)
    empty = ins[2]
    assert (empty["churn_risk_score"], empty["upsell_opportunity"], empty["total_monthly_revenue"], empty["top_service_rank"]) == ("MEDIUM", "HIGH", None, 1)
    joined = {r["customer_id"]: r for r in C.customer_360(customers, services, tickets, "joined").collect()}
    assert [joined[1][c] for c in ("service_count", "active_services", "ticket_count", "critical_tickets", "customer_health")] == [12, 8, 12, 6, "AT_RISK"]
    ji = {r["customer_id"]: r for r in C.customer_insights(customers, services, tickets, counts="joined").collect()}
    assert (ji[1]["total_monthly_revenue"], ji[1]["total_services"], ji[1]["total_active_services"], ji[1]["top_service_rank"]) == (Decimal("1600.00"), 144, 96, 2)


def test_joined_counts_equal_the_literal_join(spark):
    rnd = random.Random(5)
    customers = spark.createDataFrame([(i, f"c{i}", "SMB") for i in range(30)], CUSTOMER_SCHEMA)
    services = spark.createDataFrame(
        [(100 + i, rnd.randrange(35), rnd.choice(["ACTIVE", "TERMINATED", None]), Decimal(rnd.choice([5, 10, 10, 30]))) for i in range(60)],
        SERVICE_SCHEMA,
    )
    tickets = spark.createDataFrame(
        [(500 + i, rnd.randrange(35), rnd.choice(["CRITICAL", "MINOR", None]), dt.date(2026, 6, 1 + rnd.randrange(20))) for i in range(80)],
        TICKET_SCHEMA,
    )
    fan = customers.join(services, "customer_id", "left").join(tickets, "customer_id", "left")
    literal = fan.groupBy("customer_id").agg(
        F.count("service_id").alias("service_count"),
        F.count_if(F.col("service_status") == "ACTIVE").alias("active_services"),
        F.count("ticket_id").alias("ticket_count"),
        F.count_if(F.col("severity") == "CRITICAL").alias("critical_tickets"),
    )
    ours = C.customer_360(customers, services, tickets, "joined").select(*literal.columns)
    assert sorted(ours.collect()) == sorted(literal.collect())


def test_churn_window_edges(spark):
    customers = spark.createDataFrame([(1, "a", "SMB"), (2, "b", "SMB")], CUSTOMER_SCHEMA)
    services = spark.createDataFrame(
        [(10, 1, "ACTIVE", Decimal(1)), (11, 1, "ACTIVE", Decimal(1)), (12, 2, "ACTIVE", Decimal(1)), (13, 2, "ACTIVE", Decimal(1))],
        SERVICE_SCHEMA,
    )
    as_of = dt.date(2026, 7, 1)
    tickets = spark.createDataFrame(
        [(20 + i, 1, "CRITICAL", as_of - dt.timedelta(days=29)) for i in range(4)]
        + [(30 + i, 2, "CRITICAL", as_of - dt.timedelta(days=30)) for i in range(4)],
        TICKET_SCHEMA,
    )
    got = {r["customer_id"]: r["churn_risk_score"] for r in C.customer_insights(customers, services, tickets).collect()}
    assert got == {1: "HIGH", 2: "LOW"}


def test_ticket_count_health_edges(spark):
    customers = spark.createDataFrame([(1, "a", "SMB"), (2, "b", "SMB")], CUSTOMER_SCHEMA)
    services = spark.createDataFrame([(10, 1, "ACTIVE", Decimal(1)), (11, 2, "ACTIVE", Decimal(1))], SERVICE_SCHEMA)
    tickets = spark.createDataFrame(
        [(100 + i, 1, "MINOR", dt.date(2026, 6, 1)) for i in range(10)] + [(200 + i, 2, "MINOR", dt.date(2026, 6, 1)) for i in range(11)],
        TICKET_SCHEMA,
    )
    got = {r["customer_id"]: r["customer_health"] for r in C.customer_360(customers, services, tickets).collect()}
    assert got == {1: "GOOD", 2: "NEEDS_ATTENTION"}


def _brute_window(rows, span_us):
    out = []
    by = {}
    for r in rows:
        by.setdefault(r[0], []).append(r)
    for key, rs in by.items():
        rs.sort(key=lambda r: (r[1], r[2]))
        for i, r in enumerate(rs):
            count = sum(1 for x in rs if r[1] - span_us <= x[1] <= r[1])
            prev = rs[i - 1][1] if i else None
            out.append((key, r[1], r[2], count, prev))
    return sorted(out, key=str)


def test_trailing_count_and_previous_across_buckets(spark):
    rnd = random.Random(11)
    span = 1000
    rows = [(rnd.choice(["a", "b", "hot", "hot", "hot"]), rnd.randrange(-3000, 9000), i) for i in range(400)]
    rows += [("edge", 0, 1000), ("edge", 1000, 1001), ("edge", 1000, 1002), ("edge", 2000, 1003), ("edge", 3999, 1004)]
    df = spark.createDataFrame(rows, "k string, v long, tie long")
    for width in (span, 170, 2500):
        prev = with_previous_value(df, ["k"], "v", width, tie_cols=[F.col("tie")], out_col="prev")
        both = with_trailing_count(prev, ["k"], "v", span, out_col="n", width=width)
        got = sorted(((r["k"], r["v"], r["tie"], r["n"], r["prev"]) for r in both.collect()), key=str)
        assert got == _brute_window(rows, span), width


def test_alarm_bursts_gap_is_exclusive(spark):
    m = dt.timedelta(minutes=1)
    rows = [alarm(str(i), "NE-1", ts) for i, ts in enumerate([T0, T0 + 30 * m, T0 + 60 * m + dt.timedelta(microseconds=1), T0 + 24 * 60 * m])]
    got = sorted((r["burst_start"], r["alarms"]) for r in A.alarm_bursts(spark.createDataFrame(rows, ALARM_SCHEMA)).collect())
    assert [n for _, n in got] == [2, 1, 1]


def test_sequence_gaps_across_buckets(spark):
    seqs = [1, 2, 5, 5, 6, 10, 11, 30]
    df = spark.createDataFrame([(0, s) for s in seqs] + [(1, 7), (1, 8)], "bus_partition int, sequence_number long")
    got = sorted(tuple(r) for r in A.sequence_gaps(df, bucket=4).collect())
    assert got == [(0, 3, 4, 2), (0, 7, 9, 3), (0, 12, 29, 18)]


def test_lower_median_matches_sorting(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice("xyz"), rnd.randrange(-50_000_000, 80_000_000)) for _ in range(3000)] + [("one", 5)] + [("two", 9), ("two", 1)]
    got = {r["g"]: r["m"] for r in lower_median(spark.createDataFrame(rows, "g string, v long"), ["g"], "v", 1_000_000, "m").collect()}
    want = {}
    for g in {g for g, _ in rows}:
        vs = sorted(v for gg, v in rows if gg == g)
        want[g] = vs[(len(vs) + 1) // 2 - 1]
    assert got == want


EVENT_SCHEMA = (
    "file_name string, line_no int, event_id string, service_id long, customer_id long, service_status string, "
    "service_price decimal(12,2), plan_name string, event_time timestamp, channel string, corrupt_record string"
)
STATE_SCHEMA = (
    "service_id long, customer_id long, service_status string, service_price decimal(12,2), plan_name string, "
    "activated_at timestamp, updated_at timestamp"
)


def test_service_merge_is_split_invariant(spark):
    rnd = random.Random(8)
    services = spark.createDataFrame(
        [(i, 1, "ACTIVE", Decimal(10), "p", T0, None if i == 3 else T0 + dt.timedelta(hours=i)) for i in range(6)], STATE_SCHEMA
    )
    events = []
    for n in range(60):
        t = None if n % 13 == 0 else T0 + dt.timedelta(hours=rnd.randrange(-5, 30))
        events.append((f"f{rnd.randrange(4)}", n, f"e{n}", rnd.randrange(9), 2, rnd.choice(["ACTIVE", "SUSPENDED", None]), Decimal(rnd.randrange(50)), "q", t, None, None))
    events.append(("f9", 1, None, None, None, None, None, None, None, None, "{bad"))
    ev = spark.createDataFrame(events, EVENT_SCHEMA)
    once = sorted(S.services_upsert(services, ev).collect())
    state = S.service_state(services)
    for part in range(3):
        state = S.merge_events(state, ev.where(F.col("line_no") % 3 == part))
    assert sorted(state.select(*S.SERVICE_COLUMNS).collect()) == once
    again = S.merge_events(state, ev).select(*S.SERVICE_COLUMNS)
    assert sorted(again.collect()) == once


def test_jdbc_splits_keep_every_row(spark):
    df = spark.createDataFrame([(-5,), (None,), (0,), (7,), (100,), (101,), (49,)], "k int")
    for preds in (jdbc.range_predicates("k", 0, 100, 4), jdbc.range_predicates("k", 0, 100, 100), jdbc.bucket_predicates("k", 50)):
        got = jdbc.read_split(df, preds)
        assert sorted(got.collect(), key=str) == sorted(df.collect(), key=str)


def test_rest_statuses_make_receipts(spark):
    replies = {"a": 200, "b": 201, "c": 204, "d": 500}

    class Scripted:
        def __call__(self, url, body, headers, timeout):
            assert headers["Authorization"].startswith("Basic ") and headers["Idempotency-Key"]
            status = replies[json.loads(body)["id"]]
            return status, "" if status < 300 else "server error"

    records = spark.createDataFrame([(k, json.dumps({"id": k})) for k in replies], "cmdb_id string, payload string")
    got = {r["cmdb_id"]: r for r in X.post_records(records, "http://cmdb", "u", "p", Scripted(), retries=2, backoff=0).collect()}
    assert [got[k]["ok"] for k in "abcd"] == [True, True, False, False]
    assert got["d"]["error"] == "server error" and got["c"]["http_status"] == 204 and got["a"]["error"] is None


def test_previous_row_carries_payload_across_buckets(spark):
    from ossmill.operators.sequence import with_previous_row

    rnd = random.Random(21)
    rows = [(rnd.choice(["a", "hot", "hot"]), rnd.randrange(0, 5000), f"p{i}", i) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, v long, label string, tie long")
    got = {r["tie"]: r["prev_label"] for r in with_previous_row(df, ["k"], "v", 700, ["label"], tie_cols=["tie"], prefix="prev_").collect()}
    want = {}
    for key in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[3]))
        for i, r in enumerate(ordered):
            want[r[3]] = ordered[i - 1][2] if i else None
    assert got == want


def test_split_indexes_agree_with_predicates(spark):
    df = spark.createDataFrame([(v,) for v in (-7, -5, None, 0, 1, 24, 25, 49, 50, 99, 100, 101, 250)], "k int")
    cuts = jdbc.range_cuts(0, 100, 4)
    preds = jdbc.range_predicates("k", 0, 100, 4)
    tagged = df.select("k", jdbc.range_index("k", cuts).alias("i"), jdbc.bucket_index("k", 7).alias("b")).collect()
    for r in tagged:
        matches = [i for i, p in enumerate(preds) if df.where(F.expr(p)).where(F.col("k").eqNullSafe(F.lit(r["k"]))).count()]
        assert matches == [r["i"]]
        bmatches = [i for i, p in enumerate(jdbc.bucket_predicates("k", 7)) if df.where(F.expr(p)).where(F.col("k").eqNullSafe(F.lit(r["k"]))).count()]
        assert bmatches == [r["b"]]
    assert sorted(jdbc.read_ranges(df, "k", 4).collect(), key=str) == sorted(df.collect(), key=str)
    assert sorted(jdbc.read_buckets(df, "k", 7).collect(), key=str) == sorted(df.collect(), key=str)


def test_salted_enrichment_equals_plain_join(spark):
    rnd = random.Random(4)
    el = spark.createDataFrame(
        [element("HOT"), element("HOT", status="DOWN"), element("B"), element("C")] + [element(f"E{i}") for i in range(20)],
        ELEMENT_SCHEMA,
    )
    rows = [alarm(f"h{i}", "HOT", T0 + dt.timedelta(seconds=i)) for i in range(300)]
    rows += [alarm(f"x{i}", rnd.choice(["B", "C", "E3", "UNKNOWN", None]), T0 + dt.timedelta(seconds=i)) for i in range(100)]
    rows += [alarm("h0", "HOT", T0)]
    al = spark.createDataFrame(rows, ALARM_SCHEMA)
    plain = N.network_events_enriched(al, el, hot=[])
    for hot in (["HOT"], ["HOT", "B", None], {"HOT": 301, "C": 5}, None):
        salted = N.network_events_enriched(al, el, hot=hot, rows_per_task=3)
        assert salted.exceptAll(plain).isEmpty() and plain.exceptAll(salted).isEmpty()
    assert N.salt_counts({"HOT": 301, "C": 5}, rows_per_task=3) == {"HOT": 101, "C": 8}
    assert plain.count() == 301 * 2 + 100


def test_ticket_forecast_keeps_null_severity(spark):
    as_of = dt.date(2026, 7, 1)
    rows = [(i, 1, None if i % 2 else "CRITICAL", as_of - dt.timedelta(days=7 * (1 + i % 8))) for i in range(16)]
    rows.append((99, 1, "MINOR", as_of + dt.timedelta(days=300)))
    rows.append((98, 1, "MAJOR", as_of - dt.timedelta(days=300)))
    tickets = spark.createDataFrame(rows, TICKET_SCHEMA)
    got = C.ticket_volume_forecast(tickets, horizon_days=14).collect()
    per = {}
    for r in got:
        per.setdefault(r["severity"], []).append(r["expected_tickets"])
    assert set(per) == {None, "CRITICAL", "MAJOR"}
    assert sum(per["MAJOR"]) == 0
    assert all(len(v) == 14 for v in per.values())
    assert sum(per[None]) == 8 / 8 * 2 and sum(per["CRITICAL"]) == 8 / 8 * 2


def test_results_do_not_depend_on_partitioning(spark):
    import os

    from tests.compare import spark_rows
    from tests.conftest import SF

    def same(a, b):
        # Doubles are compared to 9 significant digits: sums of doubles
        # depend on the order the partitions are added in.
        return spark_rows(a)[1] == spark_rows(b)[1]

    read = lambda n: spark.read.parquet(os.path.join(SF, f"{n}.parquet"))
    shuffled = lambda df, n: df.repartition(n, F.rand(n))
    customers, services, tickets = read("customers"), read("services"), read("trouble_tickets")
    base = C.customer_insights(customers, services, tickets)
    other = C.customer_insights(shuffled(customers, 3), shuffled(services, 5), shuffled(tickets, 7))
    assert same(base, other)
    elements, circuits = read("network_elements"), read("circuits")
    alarms = A.bronze_alarms(read("alarm_messages"))
    inv = I.network_inventory(elements, circuits)
    m1 = N.network_performance_metrics(inv, alarms, elements)
    m2 = N.network_performance_metrics(I.network_inventory(shuffled(elements, 4), shuffled(circuits, 6)), shuffled(alarms, 9), elements)
    assert same(m1, m2)
    w1 = A.alarm_time_window(alarms).select("alarm_id", "equipment_id", "timestamp", "alarms_in_window")
    w2 = A.alarm_time_window(shuffled(alarms, 11)).select("alarm_id", "equipment_id", "timestamp", "alarms_in_window")
    assert same(w1, w2)


def test_only_valid_input_is_parsed(spark):
    """Made-up message bodies and details that lenient parsers would accept."""
    good = '{"alarm_id": "a", "timestamp": "2026-06-01T00:00:00Z"}'
    bad = ["{'alarm_id': 'a'}", '{"alarm_id": NaN}', good + " more", good + good, good + ",", "[" + good + "]"]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate([good, *bad])], "k int, text string")
    parsed = rows.select("k", parse_alarm_body(F.col("text").cast("binary")).alias("a")).select("k", "a.*").orderBy("k").collect()
    assert [r.alarm_id for r in parsed] == ["a"] + [None] * len(bad)
    times = spark.createDataFrame([("12:30:00",), ("2026-06-01 12:30:00",)], "t string").select(parse_iso_timestamp(F.col("t"))).collect()
    assert times[0][0] is None and times[1][0] is not None
    values = ['"1d"', '"NaN"', '"1.5"', "2", '"x"', '"-3e2"']
    details = spark.createDataFrame([(f'{{"value": {v}}}',) for v in values], "d string")
    assert [r[0] for r in details.select(alarm_value(F.col("d"))).collect()] == [None, None, 1.5, 2.0, None, -300.0]


def test_alarm_messages_are_parsed_once(spark):
    messages = spark.createDataFrame([(b"{}", T0)], "body binary, enqueued_time timestamp")
    plan = A.bronze_alarms(messages)._jdf.queryExecution().optimizedPlan().toString()
    assert len(set(re.findall(r"from_json\((\w+)\(", plan))) == 1


def test_alarms_are_rated_before_they_meet_elements(spark):
    alarms = spark.createDataFrame([alarm("a1", "NE-1", T0)], ALARM_SCHEMA)
    elements = spark.createDataFrame([element("NE-1"), element("NE-1")], ELEMENT_SCHEMA)
    for hot in ([], ["NE-1"]):
        rows = N.network_events_enriched(alarms, elements, hot)
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        assert rows.count() == 2 and "get_json_object" not in plan.split("Join")[0] and "get_json_object" in plan


def test_silent_element_is_an_anomaly(spark):
    day = dt.timedelta(days=1)
    rows = [alarm(f"{e}{d}{k}", e, T0 + d * day) for e in ("NE-1", "NE-2") for d in range(3) for k in range(30) if (e, d) != ("NE-2", 2)]
    elements = spark.createDataFrame([element("NE-1"), element("NE-2")], ELEMENT_SCHEMA)
    scores = N.alarm_anomaly_scores(spark.createDataFrame(rows, ALARM_SCHEMA), elements).collect()
    assert len(scores) == 6
    assert [(r.element_id, r.alarm_date, r.alarms) for r in scores if r.is_anomaly] == [("NE-2", (T0 + 2 * day).date(), 0)]
    assert N.alarm_anomaly_scores(spark.createDataFrame([], ALARM_SCHEMA), elements).count() == 0


def test_upserts_filter_by_the_touched_partitions(spark):
    folder = Workspace(spark, label="test-touched").path("t")
    spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "id int, p string").write.partitionBy("p").parquet(folder)
    table = spark.read.parquet(folder)
    some = touched_partitions(table, spark.createDataFrame([("a",), (None,)], "p string"), "p")
    assert sorted(r.id for r in some.collect()) == [1, 3]
    assert {f.rsplit("/", 2)[1] for f in (r.f for r in some.select(F.col("_metadata.file_path").alias("f")).collect())} == {"p=a", "p=__HIVE_DEFAULT_PARTITION__"}
    assert "p#" in some._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1].split("]")[0]


def test_partitions_are_replaced_by_one_write(spark):
    ws = Workspace(spark, label="test-replace")
    table = ws.overwrite(spark.createDataFrame([(1, "a"), (2, "b")], "id int, p string"), "silver.replaced", ["p"])
    replace_partitions(ws, "silver.replaced", table.where("p = 'a'").select((F.col("id") + 10).alias("id"), "p"), "p")
    assert sorted(tuple(r) for r in ws.table("silver.replaced").collect()) == [(2, "b"), (11, "a")]
    version = ws.location("silver.replaced").rsplit("/", 1)[1]
    assert shared_files.folder_names(spark, ws.table_root("silver.replaced")) == ["_current", version]
