"""Provisioning streams: incremental pickup of provisioning lines and
per-batch service upserts."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ossmill.operators.services import latest_events, merge_latest, service_state, valid_events
from ossmill.plans.landing import LANDING, StreamBatch, create_table, stream_id
from ossmill.plans.layers import Workspace
from ossmill.plans.merge import replace_partitions, touched_partitions
from ossmill.sources.provisioning import SchemaStore, evolve_fields, parse_lines
from ossmill.sources.tables import spread
from ossmill.streaming.alarms import LANDING_TRIGGER, _finish, _trigger


def ingest_provisioning(
    lines: DataFrame,
    ws: Workspace,
    store: SchemaStore,
    table: str = "bronze.provisioning_events",
    checkpoint: str | None = None,
    available_now: bool = True,
    processing_time: str = LANDING_TRIGGER,
) -> StreamingQuery:
    """Append parsed provisioning lines to ``table`` from a line stream.

    Each batch adds the fields that are new in its own lines to the schema in
    ``store`` and to the table; older rows read them as NULL. A restart on the
    same checkpoint reads each file once.
    """
    checkpoint = checkpoint or ws.checkpoint(table)
    create_table(ws, table, parse_lines(lines).schema)

    def write(batch: DataFrame, batch_id: int) -> None:
        landing = StreamBatch(ws, stream_id(ws, checkpoint), batch_id)
        if not landing.landed:
            landing.write(parse_lines(batch, evolve_fields(store, batch)), table)
            landing.finish()

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    query = _finish(_trigger(writer, available_now, processing_time).start(), available_now)
    if available_now:
        ws.register(table, ws.location(table), [LANDING])
    return query


# Hash buckets of the service state table; raise with the table's size so a
# bucket stays near a target file size.
STATE_BUCKETS = 32


def state_bucket(service_id, buckets: int = STATE_BUCKETS) -> F.Column:
    """Hash bucket of a service id; the service state table is partitioned by it."""
    return F.pmod(F.xxhash64(service_id), F.lit(buckets)).cast("int")


def upsert_services_stream(
    lines: DataFrame,
    services: DataFrame,
    ws: Workspace,
    table: str = "silver.services",
    checkpoint: str | None = None,
    available_now: bool = True,
    processing_time: str = LANDING_TRIGGER,
    buckets: int = STATE_BUCKETS,
) -> StreamingQuery:
    """Merge each micro-batch of provisioning lines into ``table`` by service_id.

    The table is seeded from ``services`` on first use and partitioned by a
    hash bucket of service_id; a batch reads and rewrites only the buckets
    of the services it mentions. Its lines are parsed once, on all cores, and
    kept as one row per service. The merge is idempotent, so a replayed
    batch changes nothing.
    """
    bucket = state_bucket(F.col("service_id"), buckets).alias("_bucket")
    if ws.location(table) is None:
        ws.overwrite(service_state(services).select("*", bucket).hint("rebalance", "_bucket"), table, ["_bucket"])

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = os.path.join(ws.table_root(table), f"batch-{uuid.uuid4().hex[:12]}")
        latest = latest_events(valid_events(parse_lines(spread(batch))))
        latest.write.parquet(folder)
        latest = ws.spark.read.schema(latest.schema).parquet(folder)
        current = touched_partitions(ws.table(table), latest.select(bucket), "_bucket").drop("_bucket")
        replace_partitions(ws, table, merge_latest(current, latest).select("*", bucket).hint("rebalance", "_bucket"), "_bucket")

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint or ws.checkpoint(table))
    return _finish(_trigger(writer, available_now, processing_time).start(), available_now)
