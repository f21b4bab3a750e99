"""Service state from provisioning events: latest-state merge and status history.

The merge is associative over event batches: applying events in any split
gives the state of applying them all at once. To make that hold, merged rows
carry the ordering key of the event that set them (``_applied``) and whether
the row was created by events (``_new``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ossmill.functions.timecols import MICROS_PER_DAY, utc_date
from ossmill.operators.sequence import with_previous_row

SERVICE_COLUMNS = (
    "service_id",
    "customer_id",
    "service_status",
    "service_price",
    "plan_name",
    "activated_at",
    "updated_at",
)

_VALUES = ("customer_id", "service_status", "service_price", "plan_name")


def valid_events(parsed: DataFrame) -> DataFrame:
    """Parsed provisioning lines that are JSON objects with a service_id."""
    return parsed.where(F.col("corrupt_record").isNull() & F.col("service_id").isNotNull())


def _event_key() -> F.Column:
    # Latest event: event_time (NULL oldest), then later file_name, then line_no.
    return F.struct(F.col("event_time"), F.col("file_name"), F.col("line_no"))


def service_state(services: DataFrame) -> DataFrame:
    """Services as merge state (original rows: no applied event, not new)."""
    key_type = "struct<event_time:timestamp,file_name:string,line_no:int>"
    return services.select(
        *SERVICE_COLUMNS,
        F.lit(None).cast(key_type).alias("_applied"),
        F.lit(False).alias("_new"),
    )


def latest_events(events: DataFrame) -> DataFrame:
    """Per service_id: values and key of its latest event and its earliest event_time."""
    values = F.struct(*[F.col(c) for c in _VALUES], F.col("event_time"))
    return events.groupBy("service_id").agg(
        F.max_by(values, _event_key()).alias("latest"),
        F.max(_event_key()).alias("key"),
        F.min("event_time").alias("first_time"),
    )


def merge_events(state: DataFrame, events: DataFrame) -> DataFrame:
    """Apply provisioning events to service state.

    An original row takes its latest event's values when that event is newer
    than the row's updated_at (or updated_at is NULL); a row set by events
    takes a later batch's event when its key is larger. Services first seen
    in events become rows whose activated_at is their earliest event_time.
    """
    return merge_latest(state, latest_events(valid_events(events)))


def merge_latest(state: DataFrame, ev: DataFrame) -> DataFrame:
    """`merge_events` for events that are reduced to `latest_events` already."""
    j = state.alias("s").join(ev.alias("e"), "service_id", "full_outer")
    has_state = F.col("s._new").isNotNull()
    has_event = F.col("e.key").isNotNull()
    original = has_state & ~F.col("s._new")
    newer = F.when(
        original & F.col("s._applied").isNull(),
        F.col("s.updated_at").isNull() | (F.col("e.latest.event_time") > F.col("s.updated_at")),
    ).otherwise(F.col("e.key") > F.col("s._applied"))
    take = has_event & (~has_state | F.coalesce(newer, F.lit(False)))
    cols = [F.when(take, F.col(f"e.latest.{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in _VALUES]
    activated = (
        F.when(~has_state, F.col("e.first_time"))
        .when(F.col("s._new") & has_event, F.least(F.col("s.activated_at"), F.col("e.first_time")))
        .otherwise(F.col("s.activated_at"))
    )
    return j.select(
        "service_id",
        *cols,
        activated.alias("activated_at"),
        F.when(take, F.col("e.latest.event_time")).otherwise(F.col("s.updated_at")).alias("updated_at"),
        F.when(take, F.col("e.key")).otherwise(F.col("s._applied")).alias("_applied"),
        F.coalesce(F.col("s._new"), F.lit(True)).alias("_new"),
    )


def services_upsert(services: DataFrame, events: DataFrame) -> DataFrame:
    """Services with each one's latest known state after the events."""
    return merge_events(service_state(services), events).select(*SERVICE_COLUMNS)


HISTORY_COLUMNS = ("service_id", "service_status", "valid_from", "valid_to", "is_current")


def service_status_history(services: DataFrame, events: DataFrame, bucket_days: int = 30) -> DataFrame:
    """Validity intervals of each service's status.

    Versions are the services row (from activated_at) then each event in
    event_time order (ties: later file_name, line_no last); exact repeats of
    an event count once; consecutive versions with one status merge.

    Ordering runs per (service, time bucket) with bucket edges stitched
    together, so a service with very many events is not one task: each
    version finds the one before it, versions whose status differs start an
    interval, and each interval's end is the start of the interval after it.
    """
    ev = valid_events(events).where(F.col("event_time").isNotNull())
    repeat_key = [c for c in ("event_id", "service_id", "customer_id", "service_status", "service_price", "plan_name", "event_time") if c in ev.columns]
    ev = ev.groupBy(*repeat_key).agg(F.min(F.struct("file_name", "line_no")).alias("__first")).select(
        *repeat_key, "__first.file_name", "__first.line_no"
    )
    first_pos = F.lit(-(2**62)).cast("long")
    versions = services.select(
        "service_id",
        "service_status",
        F.col("activated_at").alias("start"),
        first_pos.alias("__pos"),
        F.lit(None).cast("string").alias("__f"),
        F.lit(None).cast("int").alias("__l"),
    ).unionByName(
        ev.select(
            "service_id",
            "service_status",
            F.col("event_time").alias("start"),
            F.unix_micros("event_time").alias("__pos"),
            F.col("file_name").alias("__f"),
            F.col("line_no").alias("__l"),
        )
    )
    width = bucket_days * MICROS_PER_DAY
    with_prev = with_previous_row(
        versions, ["service_id"], "__pos", width, ["service_status", "__pos"], tie_cols=["__f", "__l"], prefix="__prev_"
    )
    starts = with_prev.where(
        F.col("__prev___pos").isNull() | ~F.col("__prev_service_status").eqNullSafe(F.col("service_status"))
    ).select("service_id", "service_status", "start", "__pos", "__f", "__l")
    linked = with_previous_row(
        starts, ["service_id"], "__pos", width, ["__pos", "__f", "__l"], tie_cols=["__f", "__l"], prefix="__before_"
    )
    ends = linked.where(F.col("__before___pos").isNotNull()).select(
        F.col("service_id").alias("__sid"),
        F.col("__before___pos").alias("__epos"),
        F.col("__before___f").alias("__ef"),
        F.col("__before___l").alias("__el"),
        F.col("start").alias("valid_to"),
    )
    match = (
        (F.col("service_id") == F.col("__sid"))
        & (F.col("__pos") == F.col("__epos"))
        & F.col("__f").eqNullSafe(F.col("__ef"))
        & F.col("__l").eqNullSafe(F.col("__el"))
    )
    j = starts.join(ends, match, "left")
    return j.select(
        "service_id",
        "service_status",
        F.col("start").alias("valid_from"),
        "valid_to",
        F.col("__sid").isNull().alias("is_current"),
    )


MONEY = "decimal(38,2)"


def monthly_fee(row: str = "") -> F.Column:
    """What a service brings in: its price while it is ACTIVE, else nothing."""
    return F.coalesce(F.when(F.col(f"{row}service_status") == "ACTIVE", F.col(f"{row}service_price")), F.lit(0)).cast(MONEY)


def revenue_movements(services: DataFrame, events: DataFrame) -> DataFrame:
    """Per UTC date with events, recurring revenue before and after it and why
    it changed: fees that began, ended, rose and fell.

    Events are reduced to each service's last one of the day first. From the
    first event newer than the service's row on, the service has the state of
    its latest event, so only the day before is needed to find a change.
    """
    timed = valid_events(events).where(F.col("event_time").isNotNull())
    last = timed.groupBy("service_id", utc_date(F.col("event_time")).alias("revenue_date")).agg(
        F.max_by(F.struct("service_status", "service_price", "event_time"), _event_key()).alias("e"))
    rows = services.select("service_id", "updated_at", monthly_fee().alias("own_fee"), F.lit(True).alias("known"))
    counts = F.col("known").isNull() | F.col("updated_at").isNull() | (F.col("e.event_time") > F.col("updated_at"))
    own = F.coalesce("own_fee", F.lit(0)).cast(MONEY)
    days = last.join(rows, "service_id", "left").withColumn("fee", F.when(counts, monthly_fee("e.")).otherwise(own))
    before = F.coalesce(F.lag("fee").over(Window.partitionBy("service_id").orderBy("revenue_date")), own)
    changes = days.select("revenue_date", "fee", before.alias("old"), (F.col("fee") - before).alias("change"))
    kinds = {"new_revenue": "old = 0", "lost_revenue": "old <> 0 AND fee = 0",
             "raised": "old <> 0 AND fee <> 0 AND change > 0", "lowered": "old <> 0 AND fee <> 0 AND change < 0"}
    per_day = changes.groupBy("revenue_date").agg(
        F.sum("change").alias("change"),
        *[F.sum(F.when(F.expr(rule), F.col("change")).otherwise(F.lit(0))).cast(MONEY).alias(name) for name, rule in kinds.items()])
    start = services.agg(F.sum(monthly_fee())).first()[0] or 0
    # One row per day: the running total needs no split.
    closing = (F.lit(start) + F.sum("change").over(Window.orderBy("revenue_date"))).cast(MONEY)
    return per_day.withColumn("closing", closing).select(
        "revenue_date", (F.col("closing") - F.col("change")).cast(MONEY).alias("opening"), *kinds, "closing")
