"""Single points of failure, restated metrics, revenue and the migration
queue against plain Python or by parts. The small inputs are made up."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from ossmill.jobs import network
from ossmill.operators import graph, migration
from ossmill.plans.layers import Workspace
from ossmill.sources.tables import Sources
from tests.conftest import SF, SMALL


def _reaches_core(links, start, without):
    seen, todo = {start, without}, [start]
    while todo:
        node = todo.pop()
        if node.startswith("C"):
            return True
        for other in links.get(node, ()):
            if other not in seen:
                seen.add(other)
                todo.append(other)
    return False


def _cuts(edges):
    """Per element, the nearest other element whose removal cuts it off from the core."""
    links = {}
    for a, b in edges:
        if a is not None and b is not None:
            links.setdefault(a, set()).add(b)
            links.setdefault(b, set()).add(a)
    found = {}
    for node in links:
        if node.startswith("C") or not _reaches_core(links, node, None):
            continue
        hops, ring = {node: 0}, [node]
        for at in ring:
            for other in links[at]:
                if other not in hops:
                    hops[other] = hops[at] + 1
                    ring.append(other)
        cuts = [c for c in hops if c != node and not _reaches_core(links, node, c)]
        if cuts:
            found[node] = min(cuts, key=hops.get)
    return found


@pytest.mark.parametrize("seed", range(6))
def test_single_points_of_failure_equal_removing_each_element(spark, seed):
    rng = random.Random(seed)
    names = [f"C{i}" for i in range(2)] + [f"N{i:02d}" for i in range(24)]
    edges = [(rng.choice(names), rng.choice(names)) for _ in range(24 + 4 * seed)] + [("N01", None), ("N02", "N02")]
    circuits = spark.createDataFrame(edges + edges[:3], "source_element_id string, target_element_id string")
    got = graph.single_points_of_failure(circuits, lambda c: c.startswith("C"))
    assert sorted(map(tuple, got.collect())) == sorted(_cuts(edges).items())


def test_one_landing_day_or_region_gives_its_rows_of_the_whole(spark):
    whole = {tuple(r) for r in network.operational_metrics_restated(spark, SMALL).collect()}
    days = sorted({r[0] for r in whole})
    ws = Workspace(spark, label="test-restated")
    for day in days[:1] + days[9:11]:
        got = network.operational_metrics_restated(spark, SMALL, landing_date=day, root=ws.root).collect()
        assert {tuple(r) for r in got} == {r for r in whole if r[0] == day}
    got = network.operational_metrics_restated(spark, SMALL, region_id=1).collect()
    assert {tuple(r) for r in got} == {r for r in whole if r[2] == 1}
    # The current metrics are each group's latest restatement.
    got = {tuple(r) for r in Workspace(spark, root=ws.root).table("gold.operational_metrics").select(
        "alarm_date", "region_id", "alarms", "critical_alarms", "affected_elements").collect()}
    latest = {}
    for r in sorted(whole, key=lambda r: r[0]):
        if r[0] <= days[10]:
            latest[r[1:3]] = r[1:3] + r[4:]
    touched = {r[1] for r in whole if r[0] in days[:1] + days[9:11]}
    assert got == {r for r in latest.values() if r[0] in touched}


def test_migration_days_are_exact(spark):
    day = migration.BYTES_PER_GBPS_DAY
    at = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    rows = [(1, None, at, 5), (2, "b", at, None), (3, "b", at, day - 1), (4, "b", at + dt.timedelta(1), 1), (5, "a", at, -7), (6, "Z", at, 0), (7, "c", at, 1)]
    manifest = spark.createDataFrame(rows, "file_id long, source string, modified_at timestamp, bytes long")
    got = {r["file_id"]: (r["queue_no"], r["bytes_before"], r["transfer_day"]) for r in migration.migration_schedule(manifest).collect()}
    assert got == {6: (1, 0, 0), 5: (2, 0, 0), 2: (3, 0, 0), 3: (4, 0, 0), 4: (5, Decimal(day - 1), 0), 7: (6, Decimal(day), 1), 1: (7, Decimal(day + 1), 1)}
    fast = {r["file_id"]: r["transfer_day"] for r in migration.migration_schedule(manifest, 0.5).collect()}
    assert fast[4] == 1 and fast[7] == 2


def test_running_totals_over_many_ranges(spark):
    files = Sources(spark, SF).file_manifest.repartition(7)
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = sorted(migration.migration_schedule(files).collect(), key=lambda r: r["queue_no"])
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    sizes = {r["file_id"]: max(r["bytes"] or 0, 0) for r in files.collect()}
    total = 0
    for n, row in enumerate(got, 1):
        assert (row["queue_no"], row["bytes_before"]) == (n, total)
        total += sizes[row["file_id"]]
