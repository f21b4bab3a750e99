"""Deliveries to outside systems: CRM upsert, CMDB records, BI extracts.

Nothing here collects table data to the driver. CMDB records are posted from
executor tasks (``mapInPandas``), each with basic auth, an idempotency key,
a timeout and bounded retries, and one receipt per record is written once.
Delivery is at least once: a retried task resends its records, which the
idempotency key makes harmless.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import os
import time
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ossmill.config import as_of_instant
from ossmill.functions.timecols import iso_text
from ossmill.plans.layers import Workspace
from ossmill.plans.transport import HttpTransport, OutboxTransport

# CRM Account fields: insight column -> CRM field, keyed on the first.
CRM_FIELDS = (
    ("customer_id", "oss_customer_id__c"),
    ("customer_name", "name"),
    ("account_type", "account_type__c"),
    ("customer_health", "customer_health__c"),
    ("churn_risk_score", "churn_risk__c"),
    ("upsell_opportunity", "upsell_opportunity__c"),
    ("total_monthly_revenue", "monthly_revenue__c"),
    ("total_active_services", "active_services__c"),
    ("customer_lifetime_value", "customer_lifetime_value__c"),
)
CRM_KEY = "oss_customer_id__c"
CRM_VALUE_FIELDS = tuple(t for _, t in CRM_FIELDS[1:])
CRM_COLUMNS = ("account_id",) + tuple(t for _, t in CRM_FIELDS) + ("last_sync_date__c",)


def crm_export_rows(insights: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Insights mapped onto CRM Account fields, stamped with the sync time."""
    return insights.select(
        *[F.col(s).alias(t) for s, t in CRM_FIELDS],
        F.lit(as_of_instant(as_of)).cast("timestamp").alias("last_sync_date__c"),
    )


def _crm_typed(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("account_id").cast("string"),
        F.col(CRM_KEY).cast("long"),
        *[F.col(c).cast("string") for c in ("name", "account_type__c", "customer_health__c", "churn_risk__c", "upsell_opportunity__c")],
        F.col("monthly_revenue__c").cast("decimal(38,2)"),
        F.col("active_services__c").cast("long"),
        F.col("customer_lifetime_value__c").cast("decimal(38,2)"),
        F.col("last_sync_date__c").cast("timestamp"),
    )


def crm_merge(target: DataFrame, export: DataFrame) -> DataFrame:
    """Target accounts after upserting export rows by external id.

    Matching accounts take the export's values and keep their account_id;
    unmatched export rows are added with a new account_id; accounts the
    export does not touch are kept as they are.
    """
    t = _crm_typed(target).alias("t")
    e = export.select(*[t_ for _, t_ in CRM_FIELDS], "last_sync_date__c").alias("e")
    j = t.join(e, F.col(f"t.{CRM_KEY}") == F.col(f"e.{CRM_KEY}"), "full_outer")
    matched = F.col(f"e.{CRM_KEY}").isNotNull()
    new_id = F.concat(F.lit("OSS-"), F.col(f"e.{CRM_KEY}").cast("string"))
    cols = [F.coalesce(F.col("t.account_id"), F.when(matched, new_id)).alias("account_id")]
    for c in (CRM_KEY,) + CRM_VALUE_FIELDS + ("last_sync_date__c",):
        cols.append(F.when(matched, F.col(f"e.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
    return _crm_typed(j.select(*cols))


def crm_sync_diff(target: DataFrame, export: DataFrame) -> DataFrame:
    """Classify every external id as INSERT, UPDATE, UNCHANGED or ORPHAN."""
    t = _crm_typed(target).where(F.col(CRM_KEY).isNotNull()).alias("t")
    e = export.where(F.col(CRM_KEY).isNotNull()).alias("e")
    j = t.join(e, F.col(f"t.{CRM_KEY}") == F.col(f"e.{CRM_KEY}"), "full_outer")
    differs = F.array_compact(
        F.array(
            *[F.when(~F.col(f"t.{c}").eqNullSafe(F.col(f"e.{c}")), F.lit(c)) for c in CRM_VALUE_FIELDS]
        )
    )
    per_row = j.select(
        F.coalesce(F.col(f"t.{CRM_KEY}"), F.col(f"e.{CRM_KEY}")).alias(CRM_KEY),
        F.col(f"t.{CRM_KEY}").isNotNull().alias("in_crm"),
        F.col(f"e.{CRM_KEY}").isNotNull().alias("in_export"),
        differs.alias("fields"),
    )
    g = per_row.groupBy(CRM_KEY).agg(
        F.max("in_crm").alias("in_crm"),
        F.max("in_export").alias("in_export"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("fields")))).alias("fields"),
    )
    change = (
        F.when(~F.col("in_crm"), "INSERT")
        .when(~F.col("in_export"), "ORPHAN")
        .when(F.size("fields") > 0, "UPDATE")
        .otherwise("UNCHANGED")
    )
    empty = F.array().cast("array<string>")
    return g.select(
        CRM_KEY,
        change.alias("change_type"),
        F.when(change == "UPDATE", F.col("fields")).otherwise(empty).alias("changed_fields"),
    )


def mark_synced(insights: DataFrame, exported_ids: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Insights with sync_status SYNCED and sync_date as_of for exported customers;
    other rows keep their previous values."""
    ids = exported_ids.select(F.col("customer_id").alias("__id")).distinct().withColumn("__hit", F.lit(True))
    j = insights.join(ids, insights["customer_id"] == ids["__id"], "left")
    hit = F.col("__hit").isNotNull()
    prev_status = F.col("sync_status") if "sync_status" in insights.columns else F.lit(None).cast("string")
    prev_date = F.col("sync_date") if "sync_date" in insights.columns else F.lit(None).cast("timestamp")
    keep = [c for c in insights.columns if c not in ("sync_status", "sync_date")]
    return j.select(
        *keep,
        F.when(hit, F.lit("SYNCED")).otherwise(prev_status).alias("sync_status"),
        F.when(hit, F.lit(as_of_instant(as_of)).cast("timestamp")).otherwise(prev_date).alias("sync_date"),
    )


def jdbc_upsert(
    export: DataFrame,
    url: str,
    table: str,
    key: str,
    properties: dict,
    staging_table: str | None = None,
) -> None:
    """Upsert rows into a database table: parallel write to a staging table,
    then one MERGE by ``key`` run in the database. Keys are deduplicated
    first; ``properties`` carry the credentials and are never logged."""
    staging = staging_table or f"{table}_staging"
    rows = export.dropDuplicates([key])
    writer = rows.write.mode("overwrite")
    writer.jdbc(url, staging, properties=properties)
    cols = rows.columns
    sets = ", ".join(f't."{c}" = s."{c}"' for c in cols if c != key)
    ins_cols = ", ".join(f'"{c}"' for c in cols)
    ins_vals = ", ".join(f's."{c}"' for c in cols)
    merge = (
        f'MERGE INTO {table} t USING {staging} s ON t."{key}" = s."{key}" '
        f"WHEN MATCHED THEN UPDATE SET {sets} "
        f"WHEN NOT MATCHED THEN INSERT ({ins_cols}) VALUES ({ins_vals})"
    )
    jvm = export.sparkSession.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        stmt.executeUpdate(merge)
        stmt.close()
    finally:
        conn.close()


# ---------------------------------------------------------------------------
# CMDB records over HTTP

CMDB_CLASS = "Network Device"
DEFAULT_CMDB_URL = "https://cmdb.example.invalid/api/devices"
RECEIPT_SCHEMA = T.StructType(
    [
        T.StructField("cmdb_id", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("ok", T.BooleanType()),
        T.StructField("error", T.StringType()),
    ]
)
RECEIPT_COLUMNS = tuple(f.name for f in RECEIPT_SCHEMA.fields)
OK_STATUSES = (200, 201)


CMDB_URL_CONF = "spark.ossmill.cmdb.url"
CMDB_USER_CONF = "spark.ossmill.cmdb.user"
CMDB_PASSWORD_CONF = "spark.ossmill.cmdb.password"


def cmdb_settings(spark: SparkSession) -> tuple[str, str, str]:
    """Address, user and password of the CMDB from the session's settings."""
    return (spark.conf.get(CMDB_URL_CONF, DEFAULT_CMDB_URL), spark.conf.get(CMDB_USER_CONF, ""), spark.conf.get(CMDB_PASSWORD_CONF, ""))


def cmdb_transport(ws: Workspace):
    """HTTP if an address is set; else an outbox folder of the run."""
    return HttpTransport() if ws.spark.conf.get(CMDB_URL_CONF, None) else OutboxTransport(ws.path("cmdb_outbox"))


def cmdb_payload(metrics: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """(cmdb_id, payload) with the device record as JSON; NULLs kept as JSON null."""
    record = F.struct(
        F.col("element_id").alias("cmdb_id"),
        F.col("hostname").alias("name"),
        F.lit(CMDB_CLASS).alias("class"),
        F.col("network_status").alias("operational_status"),
        F.col("region_id").alias("location"),
        F.col("network_health_score").alias("health_score"),
        iso_text(F.lit(as_of_instant(as_of)).cast("timestamp")).alias("last_updated"),
    )
    return metrics.select(
        F.col("element_id").alias("cmdb_id"), F.to_json(record, {"ignoreNullFields": "false"}).alias("payload")
    )


def _auth_header(user: str, password: str) -> str:
    return "Basic " + base64.b64encode(f"{user}:{password}".encode()).decode()


def _post_partition(url: str, auth: str, transport, retries: int, timeout: float, backoff: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            statuses, oks, errors = [], [], []
            for cmdb_id, payload in zip(batch["cmdb_id"], batch["payload"]):
                body = payload.encode("utf-8")
                headers = {
                    "Content-Type": "application/json",
                    "Authorization": auth,
                    "Idempotency-Key": hashlib.sha256(body).hexdigest(),
                }
                status, reply = 0, ""
                for attempt in range(retries + 1):
                    status, reply = transport(url, body, headers, timeout)
                    if status in OK_STATUSES or (400 <= status < 500 and status != 429):
                        break
                    if attempt < retries and backoff:
                        time.sleep(backoff * (2**attempt))
                ok = status in OK_STATUSES
                statuses.append(int(status))
                oks.append(ok)
                errors.append(None if ok else (reply or f"HTTP {status}"))
            yield pd.DataFrame(
                {
                    "cmdb_id": batch["cmdb_id"],
                    "payload": batch["payload"],
                    "http_status": pd.Series(statuses, dtype="int32"),
                    "ok": pd.Series(oks, dtype="bool"),
                    "error": pd.Series(errors, dtype="object"),
                }
            )

    return run


def post_records(
    records: DataFrame,
    url: str,
    user: str,
    password: str,
    transport=None,
    retries: int = 3,
    timeout: float = 10.0,
    backoff: float = 0.5,
    partitions: int | None = None,
) -> DataFrame:
    """Post each (cmdb_id, payload) record; one receipt per record.

    ``partitions`` bounds the number of concurrent senders. The returned
    frame posts when evaluated; write it once (see ``deliver``).
    """
    send = transport or HttpTransport()
    _ship_by_value(send)
    rows = records.repartition(partitions) if partitions else records
    fn = _post_partition(url, _auth_header(user, password), send, retries, timeout, backoff)
    return rows.mapInPandas(fn, RECEIPT_SCHEMA)


def _ship_by_value(transport) -> None:
    """Pickle this module and the transport's module by value, so executor
    tasks run the sender without needing this package installed."""
    import sys

    from pyspark import cloudpickle

    for name in {__name__, type(transport).__module__}:
        module = sys.modules.get(name)
        if module is not None and name.startswith("ossmill."):
            cloudpickle.register_pickle_by_value(module)


def deliver(ws: Workspace, receipts: DataFrame, table: str = "gold.cmdb_receipts") -> DataFrame:
    """Run the delivery once by writing its receipts; return them as stored."""
    return ws.overwrite(receipts, table).select(*RECEIPT_COLUMNS)


def retry_failed(
    ws: Workspace,
    table: str,
    url: str,
    user: str,
    password: str,
    transport=None,
    retries: int = 3,
    timeout: float = 10.0,
    backoff: float = 0.5,
) -> DataFrame:
    """Resend records whose receipts failed and write the updated receipts."""
    current = ws.table(table)
    failed = current.where(~F.col("ok")).select("cmdb_id", "payload")
    resent = post_records(failed, url, user, password, transport, retries, timeout, backoff)
    kept = current.where(F.col("ok")).select(*RECEIPT_COLUMNS)
    return ws.overwrite(kept.unionByName(resent), table).select(*RECEIPT_COLUMNS)


def first_by_key(df: DataFrame, key: Column | str, n: int) -> DataFrame:
    """The ``n`` rows with the smallest key (a bounded top-k, not a sample)."""
    return df.orderBy(key).limit(n)


# ---------------------------------------------------------------------------
# BI extracts


def write_extracts(spark: SparkSession, folder: str, datasets: dict[str, DataFrame], fmt: str = "parquet") -> DataFrame:
    """Write one file set per dataset under ``folder/<name>``, replacing earlier
    extracts, and return (extract, row_count) counted during the write itself."""
    rows = []
    for name, df in datasets.items():
        obs = Observation(f"extract_{name}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").format(fmt).save(
            os.path.join(folder, name)
        )
        rows.append((name, int(obs.get["rows"])))
    schema = T.StructType([T.StructField("extract", T.StringType()), T.StructField("row_count", T.LongType())])
    return spark.createDataFrame(rows, schema)
