"""Erase customers from the lasting tables that hold their data.

A table is rewritten without the erased rows as a new version, which the
catalog then points at; one that holds none of them stays as it is. As with
every rewrite, the version before it is kept in the table's folder, so the data
is gone for good only once that folder is removed. Each one is logged.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ossmill.config import new_run_dir
from ossmill.plans.layers import Workspace

log = logging.getLogger(__name__)

#: Source tables with customer data: (stored table, column of the customer's id).
SOURCES = {
    "customers": ("bronze.oss_customers", "customer_id"),
    "services": ("bronze.oss_services", "customer_id"),
    "trouble_tickets": ("bronze.oss_trouble_tickets", "customer_id"),
    "provisioning_events": ("bronze.provisioning_events", "customer_id"),
    "crm_accounts": ("bronze.crm_accounts", "oss_customer_id__c"),
}
#: Tables derived from them that hold rows of single customers, by customer_id.
DERIVED = ("silver.services", "silver.customer_360", "gold.customer_insights")
#: Lines that could not be parsed are kept here as text.
_TEXT = "corrupt_record"

REPORT_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType())] + [T.StructField(c, T.LongType()) for c in ("rows_before", "rows_erased", "rows_after")]
)


def former_customers(customers: DataFrame, services: DataFrame) -> DataFrame:
    """Ids of customers that have services, all of them terminated."""
    ended = F.bool_and(F.col("service_status").eqNullSafe("TERMINATED"))
    former = services.groupBy("customer_id").agg(ended.alias("ended")).where("ended").select("customer_id")
    return former.join(customers, "customer_id", "left_semi")


def _naming_texts(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Unparsed texts in which an id stands as a whole run of digits."""
    runs = rows.select(_TEXT, F.explode(F.array_distinct(F.regexp_extract_all(_TEXT, F.lit("([0-9]+)"), 1))).alias("id"))
    return runs.join(ids.select(F.col("customer_id").cast("string").alias("id")), "id", "left_semi").select(_TEXT).distinct()


def split_off(rows: DataFrame, ids: DataFrame, column: str, how: str) -> DataFrame:
    """The rows of these customers (``how`` is left_semi) or all others (left_anti)."""
    keys = ids.select(F.col("customer_id").alias(column))
    if _TEXT not in rows.columns:
        return rows.join(keys, column, how).select(rows.columns)
    parsed, texts = rows.where(F.col(_TEXT).isNull()), rows.where(F.col(_TEXT).isNotNull())
    found = parsed.join(keys, column, how).select(rows.columns)
    return found.unionByName(texts.join(_naming_texts(texts, ids), _TEXT, how).select(rows.columns))


def _erase(ws: Workspace, table: str, ids: DataFrame, column: str) -> tuple[int, int]:
    """Rewrite one table without the customers; return its rows before and those erased."""
    rows, old = ws.table(table), ws.location(table)
    before, erased = rows.count(), split_off(rows, ids, column, "left_semi").count()
    if erased:
        after = ws.overwrite(split_off(rows, ids, column, "left_anti"), table, ws.partition_columns(table)).count()
        if after != before - erased:
            ws.register(table, old, ws.partition_columns(table))
            raise RuntimeError(f"erasing {erased} of {before} rows of {table} left {after}; the old version is back in place")
        log.warning("%s: the version before the erasure is still in %s", table, old)
    return before, erased


def erase_customers(ws: Workspace, ids: DataFrame) -> DataFrame:
    """Erase the customers in ``ids`` (column customer_id) from all tables of a workspace.

    Returns one row per source table with its rows before, erased and after.
    Rows without a customer id stay. A provisioning line that could not be
    parsed goes if one of the ids stands in it as a whole number. Tables that
    the workspace lacks are left out, and erasing the same ids again changes
    nothing. No stream may write to the tables meanwhile.
    """
    folder = new_run_dir(ws.spark, "erasure")
    # The ids may come from a table that is about to be rewritten.
    ids.select(F.col("customer_id").cast("long")).where("customer_id IS NOT NULL").distinct().write.parquet(folder)
    ids = ws.spark.read.parquet(folder)
    for table in DERIVED:
        if ws.location(table) is not None:
            _erase(ws, table, ids, "customer_id")
    report = []
    for name, (table, column) in SOURCES.items():
        if ws.location(table) is not None:
            before, erased = _erase(ws, table, ids, column)
            report.append((name, before, erased, before - erased))
    return ws.spark.createDataFrame(report, REPORT_SCHEMA)
