"""Jobs without a SQL statement, checked against plain-Python versions over
the sf0.01 tables."""

import hashlib
import json
import math
import os
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict, deque

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ossmill.jobs import alarms, exports, inventory_ops, network
from ossmill.jobs import sql as ref
from tests.compare import duck_rows, spark_rows
from tests.conftest import SF


def rows(name):
    return pq.read_table(os.path.join(SF, f"{name}.parquet")).to_pylist()


def iso_micros(text):
    import datetime as dt

    if text is None:
        return None
    t = text.strip()
    try:
        v = dt.datetime.fromisoformat(t.replace("Z", "+00:00"))
    except ValueError:
        return None
    if v.tzinfo is None:
        v = v.replace(tzinfo=dt.timezone.utc)
    return (v - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def test_xml_alarm_ingest_matches_element_tree(spark):
    out = alarms.xml_alarm_ingest(spark, SF)
    _, got = spark_rows(out.drop("received_at"))
    want = Counter()
    fields = ("alarm_id", "severity", "alarm_type", "equipment_id", "timestamp", "details")
    for r in rows("alarm_xml"):
        try:
            root = ET.fromstring(r["xml_text"].encode("utf-8"))
        except ET.ParseError:
            want[(r["file_name"],) + (None,) * 6] += 1
            continue
        for a in root.findall("alarm"):
            vals = []
            for f in fields:
                el = a.find(f)
                v = None if el is None else (el.text or "")
                vals.append(iso_micros(v) if f == "timestamp" else v)
            want[(r["file_name"], *vals)] += 1
    assert got == want


def test_unstructured_ingest_hash_and_text(spark):
    out = {r["path"]: r for r in inventory_ops.unstructured_ingest(spark, SF).collect()}
    for r in rows("device_files"):
        got = out[r["path"]]
        content = r["content"]
        assert got["sha256"] == hashlib.sha256(content).hexdigest()
        assert got["size_bytes"] == len(content)
        assert got["text"] == content.decode("utf-8", "replace")
        try:
            content.decode("utf-8")
            ok = True
        except UnicodeDecodeError:
            ok = False
        assert got["is_utf8"] == ok


def test_config_change_log_matches_python(spark):
    got = {r["path"]: r.asDict() for r in inventory_ops.config_change_log(spark, SF).collect()}
    by_device = defaultdict(list)
    for r in rows("device_files"):
        device = r["path"].split("/backups/", 1)[1].split("/", 1)[0]
        by_device[device].append(r)
    want = {}
    for device, files in by_device.items():
        files.sort(key=lambda r: (r["modification_time"], r["path"]))
        prev = None
        for f in files:
            sha = hashlib.sha256(f["content"]).hexdigest()
            prev_sha = hashlib.sha256(prev["content"]).hexdigest() if prev else None
            if f["content"] and sha != prev_sha:
                cur = Counter(f["content"].decode("utf-8", "replace").splitlines())
                old = Counter(prev["content"].decode("utf-8", "replace").splitlines()) if prev else Counter()
                changed = sum(((cur - old) + (old - cur)).values())
                want[f["path"]] = (device, sha, prev["path"] if prev else None, changed)
            prev = f
    assert {p: (g["device"], g["sha256"], g["previous_path"], g["lines_changed"]) for p, g in got.items()} == want


def test_alarm_quarantine_matches_python(spark):
    got = Counter(
        (r["bus_partition"], r["sequence_number"], r["reason"], r["body_text"])
        for r in alarms.alarm_quarantine(spark, SF).collect()
    )
    want = Counter()
    for r in rows("alarm_messages"):
        body = r["body"]
        obj = None
        if body is not None:
            try:
                v = json.loads(body.decode("utf-8"))
                obj = v if isinstance(v, dict) else None
            except (UnicodeDecodeError, ValueError):
                obj = None
        get = (lambda k: obj.get(k) if obj else None)
        ts = iso_micros(get("timestamp")) if isinstance(get("timestamp"), str) else None
        fields = [get(k) for k in ("alarm_id", "severity", "alarm_type", "equipment_id", "details")] + [ts]
        if all(v is None for v in fields):
            reason = "UNPARSEABLE"
        elif get("alarm_id") is None:
            reason = "MISSING_ALARM_ID"
        elif get("equipment_id") is None:
            reason = "MISSING_EQUIPMENT_ID"
        elif ts is None:
            reason = "MISSING_TIMESTAMP"
        else:
            continue
        text = None if body is None else body.decode("utf-8", "replace")
        want[(r["bus_partition"], r["sequence_number"], reason, text)] += 1
    assert got == want


def _graph():
    adj = defaultdict(set)
    for r in rows("circuits"):
        a, b = r["source_element_id"], r["target_element_id"]
        if a is None or b is None:
            continue
        adj[a].add(b)
        adj[b].add(a)
    return adj


def test_network_components_match_union_find(spark):
    adj = _graph()
    want = {}
    for start in sorted(adj):
        if start in want:
            continue
        seen, queue = {start}, deque([start])
        while queue:
            for n in adj[queue.popleft()]:
                if n not in seen:
                    seen.add(n)
                    queue.append(n)
        comp = min(seen)
        for n in seen:
            want[n] = (comp, len(seen))
    got = {r["element_id"]: (r["component_id"], r["component_size"]) for r in inventory_ops.network_components(spark, SF).collect()}
    assert got == want


def test_hop_distance_matches_bfs(spark):
    adj = _graph()
    dist, nearest = {}, {}
    cores = sorted(n for n in adj if n.startswith("NE-CORE-"))
    for core in cores:
        d = {core: 0}
        queue = deque([core])
        while queue:
            u = queue.popleft()
            for v in adj[u]:
                if v not in d:
                    d[v] = d[u] + 1
                    queue.append(v)
        for n, h in d.items():
            if n not in dist or h < dist[n] or (h == dist[n] and core < nearest[n]):
                dist[n], nearest[n] = h, core
    got = {r["element_id"]: (r["hops"], r["nearest_core"]) for r in inventory_ops.hop_distance_from_core(spark, SF).collect()}
    assert got == {n: (dist[n], nearest[n]) for n in dist}


def test_alarm_value_quantiles_rank_error(spark, duck):
    values = defaultdict(list)
    for cat, v in duck.execute(f"WITH {ref.ENRICHED_CTE} SELECT event_category, alarm_value FROM enriched WHERE alarm_value IS NOT NULL").fetchall():
        values[cat].append(v)
    got = {r["event_category"]: r for r in network.alarm_value_quantiles(spark, SF).collect()}
    assert set(got) == set(values)
    for cat, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[cat]["n"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            exact = math.ceil(q * n)
            v = got[cat][col]
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(r - exact) for r in ranks) <= 0.01 * n


def test_approx_alarmed_elements_within_tolerance(spark, duck):
    exact = {
        (d, r): n
        for d, r, n in duck.execute(
            f"WITH {ref.ENRICHED_CTE} SELECT CAST(\"timestamp\" AS DATE), region_id, COUNT(DISTINCT equipment_id) "
            "FROM enriched GROUP BY 1, 2"
        ).fetchall()
    }
    got = {(r["alarm_date"], r["region_id"]): r["approx_elements"] for r in network.approx_alarmed_elements(spark, SF).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.06 * n


def test_cmdb_payloads_and_receipts(spark, duck):
    receipts = exports.cmdb_export(spark, SF).collect()
    metrics = {r[0]: r for r in duck.execute(f"WITH {ref.METRICS_CTE} SELECT element_id, hostname, network_status, region_id, network_health_score FROM metrics").fetchall()}
    assert len(receipts) == len(metrics)
    for r in receipts:
        body = json.loads(r["payload"])
        m = metrics[r["cmdb_id"]]
        assert list(body) == ["cmdb_id", "name", "class", "operational_status", "location", "health_score", "last_updated"]
        assert (body["cmdb_id"], body["name"], body["operational_status"], body["location"], body["health_score"]) == (m[0], m[1], m[2], m[3], m[4])
        assert body["class"] == "Network Device" and body["last_updated"] == "2026-07-01T00:00:00Z"
        assert r["ok"] and r["http_status"] in (200, 201) and r["error"] is None


def test_cmdb_export_limited_takes_smallest_ids(spark):
    got = exports.cmdb_export_limited(spark, SF, n=25).collect()
    ids = sorted(r["cmdb_id"] for r in got)
    all_ids = sorted(r["cmdb_id"] for r in exports.cmdb_export(spark, SF).collect())
    assert ids == all_ids[:25]


def test_cmdb_retry_failed_resends_everything(spark):
    got = exports.cmdb_retry_failed(spark, SF).collect()
    assert got and all(r["ok"] for r in got)


def test_prepare_columns_round_trip(spark):
    # The key is made up for the test.
    spark.conf.set(inventory_ops.ENCRYPTION_KEY_CONF, "0123456789abcdef0123456789abcdef")
    try:
        out = inventory_ops.prepare_columns(spark, SF)
        key = F.lit(b"0123456789abcdef0123456789abcdef")
        back = out.select(
            "customer_id", "customer_name", "account_type",
            F.aes_decrypt("contact_email_enc", key, F.lit("GCM")).cast("string").alias("email"),
            F.aes_decrypt("contact_phone_enc", key, F.lit("GCM")).cast("string").alias("phone"),
        ).collect()
    finally:
        spark.conf.unset(inventory_ops.ENCRYPTION_KEY_CONF)
    src = {r["customer_id"]: r for r in rows("customers")}
    for r in back:
        s = src[r["customer_id"]]
        name = " ".join(s["customer_name"].split()) if s["customer_name"] is not None else None
        assert r["customer_name"] == (name or None)
        acct = s["account_type"].strip().upper() if s["account_type"] is not None else None
        assert r["account_type"] == (acct or None)
        assert r["email"] == (s["contact_email"].strip().lower() if s["contact_email"] is not None else None)
        assert r["phone"] == (s["contact_phone"].strip() if s["contact_phone"] is not None else None)


def test_reconcile_tables_counts_and_self_match(spark):
    from ossmill.operators.migration import reconcile_tables
    from ossmill.operators.inventory import ELEMENT_COLUMNS

    elements = spark.read.parquet(os.path.join(SF, "network_elements.parquet")).select(*ELEMENT_COLUMNS)
    same = reconcile_tables(elements, elements.orderBy(F.rand(7)), "region_id").collect()
    assert all(r["matched"] for r in same)
    got = {r["region_id"]: r for r in inventory_ops.reconcile_tables(spark, SF).collect()}
    src = Counter(r["region_id"] for r in rows("network_elements"))
    cpy = Counter(r["region_id"] for r in rows("elements_prior"))
    assert {k: (v["source_rows"], v["copy_rows"]) for k, v in got.items()} == {k: (src[k], cpy[k]) for k in set(src) | set(cpy)}


def test_bronze_landing_equals_parse(spark, duck):
    out = alarms.bronze_alarms(spark, SF)
    names, got = spark_rows(out)
    assert got == duck_rows(duck, ref.BRONZE_ALARMS_SQL, names)


def test_feed_union_counts(spark):
    out = alarms.alarm_feed_union(spark, SF)
    xml_alarms = 0
    for r in rows("alarm_xml"):
        try:
            xml_alarms += len(ET.fromstring(r["xml_text"].encode("utf-8")).findall("alarm"))
        except ET.ParseError:
            pass
    counts = {r["feed"]: r["count"] for r in out.groupBy("feed").count().collect()}
    assert counts == {"STREAM": len(rows("alarm_messages")), "XML": xml_alarms}
