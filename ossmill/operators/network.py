"""Network operators: enriched alarms, element metrics and their rollups.

Enriched alarms pair each alarm with every element row of the same id, so a
repeated element row repeats the alarm. Metrics over enriched alarms are
computed without that row-level join: alarms are aggregated per equipment
first and the counts are scaled by the number of element rows of the id
(averages, maxima and distinct counts do not change under repetition). The
join then touches one row per element instead of every alarm, so a hot
equipment id no longer skews it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ossmill.functions import rules
from ossmill.functions.parsing import BRONZE_ALARM_COLUMNS, alarm_value
from ossmill.functions.timecols import utc_date

ELEMENT_ATTRS = ("region_id", "hostname", "ip_address", "operational_status")
ENRICHED_COLUMNS = BRONZE_ALARM_COLUMNS + ELEMENT_ATTRS + ("event_category", "alarm_value")

METRICS_COLUMNS = (
    "element_id",
    "hostname",
    "network_status",
    "region_id",
    "alarm_count",
    "critical_alarms",
    "avg_performance_value",
    "last_event_time",
    "event_category_count",
    "network_health_score",
)


def element_multiplicity(elements: DataFrame) -> DataFrame:
    """Rows per element_id in the element table (how often an alarm repeats)."""
    return (
        elements.where(F.col("element_id").isNotNull())
        .groupBy(F.col("element_id").alias("equipment_id"))
        .agg(F.count(F.lit(1)).alias("element_rows"))
    )


def with_category(alarms: DataFrame) -> DataFrame:
    return alarms.withColumn("event_category", rules.event_category(F.col("alarm_type"))).withColumn(
        "alarm_value", alarm_value(F.col("details"))
    )


# Keys holding at least this share of rows are salted (at most 1 / HOT_SHARE
# keys qualify); each gets one join task per ROWS_PER_TASK of its rows, at
# least MIN_SALTS and at most MAX_SALTS.
HOT_SHARE = 0.001
ROWS_PER_TASK = 2_000_000
MIN_SALTS = 8
MAX_SALTS = 4096


def hot_key_counts(df: DataFrame, col: str, share: float = HOT_SHARE) -> dict:
    """{value: rows} for values of ``col`` holding at least ``share`` of the
    non-NULL rows. Counted with a partial aggregation; at most ``1 / share``
    entries reach the driver."""
    keyed = df.where(F.col(col).isNotNull())
    counts = keyed.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    total = keyed.select(F.count(F.lit(1)).alias("n")).first()["n"]
    if not total:
        return {}
    return {r[col]: r["n"] for r in counts.where(F.col("n") >= F.lit(share * total)).collect()}


def hot_keys(df: DataFrame, col: str, share: float = HOT_SHARE) -> list:
    """Values of ``col`` holding at least ``share`` of the non-NULL rows."""
    return list(hot_key_counts(df, col, share))


def salt_counts(hot: dict | list, rows_per_task: int = ROWS_PER_TASK) -> dict:
    """Join tasks per hot key: one per ``rows_per_task`` rows, within
    [MIN_SALTS, MAX_SALTS]; keys given without counts get MIN_SALTS."""
    if isinstance(hot, dict):
        return {
            k: max(MIN_SALTS, min(MAX_SALTS, -(-int(n) // rows_per_task))) for k, n in hot.items() if k is not None
        }
    return {k: MIN_SALTS for k in hot if k is not None}


def network_events_enriched(
    alarms: DataFrame, elements: DataFrame, hot: dict | list | None = None, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Every alarm with the attributes of each element row of its equipment id.

    Alarms of hot equipment ids are salted over as many join tasks as their
    row count needs, and the element rows of those ids are repeated once
    per salt, so one noisy element never lands in one join task, whether or
    not adaptive skew handling is on. ``hot`` ({id: rows}, or a list of ids)
    only steers distribution; when omitted it is counted from ``alarms``.
    On a streaming frame each micro-batch is joined as a whole. Categories and
    values are found before the join, once per alarm and not once per element row.
    """
    attrs = elements.where(F.col("element_id").isNotNull()).select(
        F.col("element_id").alias("__eid"), *ELEMENT_ATTRS
    )
    plain = alarms.isStreaming
    rated = with_category(alarms)
    salts = {} if plain else salt_counts(hot_key_counts(alarms, "equipment_id") if hot is None else hot, rows_per_task)
    if not salts:
        return rated.join(attrs, rated["equipment_id"] == attrs["__eid"], "left").select(*ENRICHED_COLUMNS)

    def salts_of(key: F.Column) -> F.Column:
        """Salts of a hot key, else NULL. Keys with equally many are looked up as a set, whose cost does not grow with their number."""
        counts = {n: [k for k in salts if salts[k] == n] for n in sorted(set(salts.values()))}
        return F.coalesce(*[F.when(key.isin(keys), F.lit(n)) for n, keys in counts.items()])

    spread_key = F.xxhash64("alarm_id", "timestamp", "ingestion_time", "details")
    n_alarm = salts_of(F.col("equipment_id"))
    salted = rated.withColumn(
        "__salt", F.when(n_alarm.isNotNull(), F.pmod(spread_key, n_alarm)).otherwise(F.lit(0)).cast("long")
    )
    n_elem = salts_of(F.col("__eid"))
    copies = F.when(n_elem.isNotNull(), F.sequence(F.lit(0).cast("long"), (n_elem - 1).cast("long"))).otherwise(
        F.array(F.lit(0).cast("long"))
    )
    salted_attrs = attrs.withColumn("__esalt", F.explode(copies))
    cond = (F.col("equipment_id") == F.col("__eid")) & (F.col("__salt") == F.col("__esalt"))
    return salted.join(salted_attrs, cond, "left").select(*ENRICHED_COLUMNS)


def alarm_stats_per_equipment(alarms: DataFrame) -> DataFrame:
    a = with_category(alarms)
    return a.where(F.col("equipment_id").isNotNull()).groupBy("equipment_id").agg(
        F.count("alarm_id").alias("alarm_count"),
        F.count_if(F.col("severity") == "CRITICAL").alias("critical_alarms"),
        F.avg(F.when(F.col("event_category") == "PERFORMANCE", F.col("alarm_value"))).alias(
            "avg_performance_value"
        ),
        F.max("timestamp").alias("last_event_time"),
        F.count_distinct("event_category").alias("event_category_count"),
    )


def network_performance_metrics(
    inventory: DataFrame, alarms: DataFrame, elements: DataFrame
) -> DataFrame:
    """Per inventory element: alarm statistics over its enriched alarms and a health score."""
    stats = alarm_stats_per_equipment(alarms).join(element_multiplicity(elements), "equipment_id")
    k = F.col("element_rows")
    stats = stats.select(
        F.col("equipment_id").alias("element_id"),
        (F.col("alarm_count") * k).alias("alarm_count"),
        (F.col("critical_alarms") * k).alias("critical_alarms"),
        "avg_performance_value",
        "last_event_time",
        "event_category_count",
    )
    m = inventory.select("element_id", "hostname", "network_status", "region_id").join(
        stats, "element_id", "left"
    )
    alarm_count = F.coalesce("alarm_count", F.lit(0)).cast("long")
    critical = F.coalesce("critical_alarms", F.lit(0)).cast("long")
    return m.select(
        "element_id",
        "hostname",
        "network_status",
        "region_id",
        alarm_count.alias("alarm_count"),
        critical.alias("critical_alarms"),
        "avg_performance_value",
        "last_event_time",
        F.coalesce("event_category_count", F.lit(0)).cast("long").alias("event_category_count"),
        rules.network_health_score(critical, alarm_count).alias("network_health_score"),
    )


# Region and status rollup published as the dashboard view; {metrics} is the
# metrics table name.
DASHBOARD_VIEW_SQL = """
SELECT region_id,
       network_status,
       COUNT(*) AS element_count,
       AVG(network_health_score) AS avg_health_score,
       SUM(critical_alarms) AS total_critical_alarms,
       SUM(alarm_count) AS total_alarms
FROM {metrics}
GROUP BY region_id, network_status
"""


def network_performance_dashboard(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy("region_id", "network_status").agg(
        F.count(F.lit(1)).alias("element_count"),
        F.avg("network_health_score").alias("avg_health_score"),
        F.sum("critical_alarms").cast("long").alias("total_critical_alarms"),
        F.sum("alarm_count").cast("long").alias("total_alarms"),
    )


def _element_regions(elements: DataFrame) -> DataFrame:
    """One row per element row: (equipment_id, region_id); repeats kept."""
    return elements.where(F.col("element_id").isNotNull()).select(
        F.col("element_id").alias("equipment_id"), "region_id"
    )


def operational_metrics(alarms: DataFrame, elements: DataFrame) -> DataFrame:
    """Daily alarm load per region over enriched alarms.

    Alarms are reduced per (date, equipment) before meeting the element rows.
    """
    daily = alarms.groupBy(utc_date(F.col("timestamp")).alias("alarm_date"), "equipment_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("severity") == "CRITICAL").alias("c")
    )
    joined = daily.join(_element_regions(elements), "equipment_id", "left")
    return joined.groupBy("alarm_date", "region_id").agg(
        F.sum("n").cast("long").alias("alarms"),
        F.sum("c").cast("long").alias("critical_alarms"),
        F.count_distinct("equipment_id").alias("affected_elements"),
    )


def landed_alarm_counts(alarms: DataFrame) -> DataFrame:
    """Alarms and critical alarms per landing day, alarm day and equipment."""
    return alarms.groupBy("ingestion_date", utc_date(F.col("timestamp")).alias("alarm_date"), "equipment_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("severity") == "CRITICAL").alias("c"))


def restated_metrics(counts: DataFrame, elements: DataFrame, region_id: int | None = None) -> DataFrame:
    """Operational metrics as they stood after each landing day that changed them.

    An element is counted on the landing day that brings its first alarm of
    the alarm day and region, so the affected elements add up like the alarms.
    """
    regions = _element_regions(elements).groupBy("equipment_id", "region_id").agg(F.count(F.lit(1)).alias("k"))
    placed = counts.join(regions, "equipment_id", "left")
    if region_id is not None:
        placed = placed.where(F.col("region_id") == region_id)
    k = F.coalesce("k", F.lit(1))
    first = F.min("ingestion_date").over(Window.partitionBy("alarm_date", "region_id", "equipment_id"))
    is_new = F.col("equipment_id").isNotNull() & (F.col("ingestion_date") == first)
    days = placed.withColumn("is_new", is_new).groupBy("ingestion_date", "alarm_date", "region_id").agg(
        F.sum(F.col("n") * k).alias("alarms_added"), F.sum(F.col("c") * k).alias("c"), F.count_if("is_new").alias("e"))
    so_far = Window.partitionBy("alarm_date", "region_id").orderBy("ingestion_date")
    return days.select(
        "ingestion_date", "alarm_date", "region_id", "alarms_added", F.sum("alarms_added").over(so_far).alias("alarms"),
        F.sum("c").over(so_far).alias("critical_alarms"), F.sum("e").over(so_far).alias("affected_elements"))


def top_noisy_elements(metrics: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` elements with the most alarms per region (a per-group limit)."""
    w = Window.partitionBy("region_id").orderBy(
        F.desc("alarm_count"), F.desc("critical_alarms"), F.asc("element_id")
    )
    return (
        metrics.where(F.col("region_id").isNotNull())
        .withColumn("noise_rank", F.row_number().over(w))
        .where(F.col("noise_rank") <= k)
        .select("region_id", "noise_rank", "element_id", "alarm_count", "critical_alarms")
    )


_CATEGORIES = ("CONNECTIVITY", "PERFORMANCE", "SECURITY", "OTHER")


def alarm_category_pivot(alarms: DataFrame, elements: DataFrame) -> DataFrame:
    """Per (equipment, alarm date): enriched alarm counts spread over the four categories."""
    a = with_category(alarms).where(F.col("equipment_id").isNotNull() & F.col("timestamp").isNotNull())
    daily = a.groupBy("equipment_id", utc_date(F.col("timestamp")).alias("alarm_date")).agg(
        *[F.count_if(F.col("event_category") == c).alias(c.lower()) for c in _CATEGORIES]
    )
    k = F.coalesce(F.col("element_rows"), F.lit(1))
    scaled = daily.join(element_multiplicity(elements), "equipment_id", "left").select(
        "equipment_id", "alarm_date", *[(F.col(c.lower()) * k).cast("long").alias(c.lower()) for c in _CATEGORIES]
    )
    total = sum((F.col(c.lower()) for c in _CATEGORIES[1:]), F.col(_CATEGORIES[0].lower()))
    return scaled.withColumn("total", total.cast("long"))


def repeated_by_element_rows(alarms: DataFrame, elements: DataFrame) -> DataFrame:
    """Alarm rows repeated as often as enrichment repeats them.

    Only ids with two or more element rows are joined, so the join side is
    the (small) set of repeated inventory keys.
    """
    repeated = element_multiplicity(elements).where(F.col("element_rows") > 1)
    j = alarms.join(repeated, "equipment_id", "left")
    return j.withColumn(
        "__rep", F.explode(F.sequence(F.lit(1), F.coalesce(F.col("element_rows"), F.lit(1)).cast("int")))
    ).drop("__rep", "element_rows")


def alarm_value_quantiles(alarms: DataFrame, elements: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95, p99 of alarm values per event category (mergeable sketches)."""
    a = with_category(repeated_by_element_rows(alarms, elements)).where(F.col("alarm_value").isNotNull())
    q = F.percentile_approx("alarm_value", [0.5, 0.95, 0.99], accuracy)
    return a.groupBy("event_category").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "event_category",
        "n",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p95"),
        F.col("q")[2].alias("p99"),
    )


def approx_alarmed_elements(alarms: DataFrame, elements: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct alarmed elements per (alarm date, region)."""
    pairs = alarms.select(utc_date(F.col("timestamp")).alias("alarm_date"), "equipment_id").distinct()
    regions = _element_regions(elements).distinct()
    joined = pairs.join(regions, "equipment_id", "left")
    return joined.groupBy("alarm_date", "region_id").agg(
        F.approx_count_distinct("equipment_id", rsd).alias("approx_elements")
    )


def heavy_hitter_equipment(alarms: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Equipment ids with at least ``min_share`` of the alarm rows (non-NULL ids).

    Counts are exact: a partial aggregation per id keeps hot ids cheap. The
    total is one scalar action.
    """
    keyed = alarms.where(F.col("equipment_id").isNotNull())
    counts = keyed.groupBy("equipment_id").agg(F.count(F.lit(1)).alias("approx_alarms"))
    total = keyed.select(F.count(F.lit(1)).alias("n")).first()["n"]
    if not total:
        return counts.limit(0).withColumn("share", F.lit(None).cast("double"))
    return counts.where(F.col("approx_alarms") >= F.lit(min_share * total)).withColumn(
        "share", F.col("approx_alarms") / F.lit(float(total))
    )


def element_ticket_health(metrics: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per element: its customer tickets beside alarm health."""
    t = tickets.where(F.col("element_id").isNotNull()).groupBy("element_id").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("severity") == "CRITICAL").alias("critical_tickets"),
        F.count_if(F.col("ticket_status").isin("OPEN", "IN_PROGRESS")).alias("open_tickets"),
    )
    j = metrics.select("element_id", "region_id", "alarm_count", "network_health_score").join(
        t, "element_id", "left"
    )
    return j.select(
        "element_id",
        "region_id",
        "alarm_count",
        "network_health_score",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("tickets", "critical_tickets", "open_tickets")],
    )


def ticket_alarm_correlation(tickets: DataFrame, alarms: DataFrame) -> DataFrame:
    """Per ticket: its element's alarms in the 24 hours before the ticket's day began.

    That window is exactly the previous UTC day, so alarms are aggregated per
    (equipment, day) and equi-joined; no range join is needed.
    """
    daily = alarms.where(F.col("equipment_id").isNotNull() & F.col("timestamp").isNotNull()).groupBy(
        F.col("equipment_id").alias("element_id"), utc_date(F.col("timestamp")).alias("alarm_date")
    ).agg(
        F.count(F.lit(1)).alias("prior_alarms"),
        F.count_if(F.col("severity") == "CRITICAL").alias("prior_critical"),
        F.min("timestamp").alias("first_alarm_time"),
    )
    t = tickets.where(F.col("element_id").isNotNull() & F.col("created_date").isNotNull()).select(
        "ticket_id", "element_id", "created_date", F.date_sub("created_date", 1).alias("alarm_date")
    )
    j = t.join(daily, ["element_id", "alarm_date"], "left")
    return j.select(
        "ticket_id",
        "element_id",
        "created_date",
        F.coalesce("prior_alarms", F.lit(0)).cast("long").alias("prior_alarms"),
        F.coalesce("prior_critical", F.lit(0)).cast("long").alias("prior_critical"),
        "first_alarm_time",
    )


def alarm_anomaly_scores(alarms: DataFrame, elements: DataFrame, z_threshold: float = 3.0) -> DataFrame:
    """Score element-days whose alarm count departs from their element type's norm.

    The norm of a type is its mean alarms per element-day over the observed
    days (days without alarms count as zero): total alarms / (elements x
    days). Counts are scored as Poisson deviations ``(x - mean) / sqrt(mean)``,
    NULL for a type without alarms. Every element has a row for every observed
    day, so one that falls silent shows up too. The list of observed days is
    one small action.
    """
    known = elements.where(F.col("element_id").isNotNull()).groupBy("element_id").agg(
        F.min("element_type").alias("element_type")
    )
    a = alarms.where(F.col("equipment_id").isNotNull() & F.col("timestamp").isNotNull())
    daily = a.groupBy(F.col("equipment_id").alias("element_id"), utc_date(F.col("timestamp")).alias("alarm_date")).agg(
        F.count(F.lit(1)).alias("alarms")
    )
    daily = daily.join(known, "element_id")
    days = sorted(r["alarm_date"] for r in daily.select("alarm_date").distinct().collect())
    types = known.groupBy("element_type").agg(F.count(F.lit(1)).alias("elements"))
    totals = daily.groupBy(F.col("element_type").alias("__of")).agg(F.sum("alarms").alias("type_alarms"))
    norm = types.join(totals, F.col("element_type").eqNullSafe(F.col("__of")), "left").select(
        "element_type",
        (F.coalesce("type_alarms", F.lit(0)) / (F.col("elements") * F.lit(max(1, len(days))))).alias("expected_alarms"),
    )
    every_day = known.select("element_id", "element_type", F.explode(F.array(*map(F.lit, days)).cast("array<date>")).alias("alarm_date"))
    counts = daily.select("element_id", "alarm_date", "alarms")
    filled = every_day.join(counts, ["element_id", "alarm_date"], "left").withColumn("alarms", F.coalesce("alarms", F.lit(0)).cast("long"))
    own = norm.withColumnRenamed("element_type", "__type")
    scored = filled.join(own, F.col("element_type").eqNullSafe(F.col("__type"))).withColumn(
        "z_score", (F.col("alarms") - F.col("expected_alarms")) / F.nullif(F.sqrt("expected_alarms"), F.lit(0.0))
    )
    return scored.select(
        "element_id",
        "element_type",
        "alarm_date",
        "alarms",
        "expected_alarms",
        "z_score",
        F.coalesce(F.abs("z_score") > z_threshold, F.lit(False)).alias("is_anomaly"),
    )
