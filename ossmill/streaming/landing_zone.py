"""The drop folder: XML alarm feeds, JSON provisioning files and device backups.

One stream per kind of file remembers which files it has taken. Its batches
land in the kind's bronze table and, with the figures of every file, in one
ledger.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ossmill.functions.parsing import decode_utf8, decode_utf8_lenient
from ossmill.functions.timecols import utc_date
from ossmill.operators.files import land_files
from ossmill.plans.landing import LANDING, StreamBatch, create_table, last_landed, stream_id
from ossmill.plans.layers import Workspace
from ossmill.sources import shared_files
from ossmill.sources.provisioning import SchemaStore, evolve_fields, parse_lines
from ossmill.sources.shared_files import new_empty_files
from ossmill.sources.xml_feed import parse_xml_alarms

LEDGER = "bronze.landing_ledger"
LEDGER_SCHEMA = "kind string, path string, size_bytes long, records long, rejected long"
LEDGER_COLUMNS = ("kind", "path", "size_bytes", "records", "rejected")
SCHEMA_FILE = "provisioning_events.json"
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# What Spark's binaryFile source returns.
FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()), T.StructField("content", T.BinaryType())])


def xml_rows(files: DataFrame, ws: Workspace) -> DataFrame:
    return parse_xml_alarms(files.select(
        F.col("path").alias("file_name"), F.col("modification_time").alias("received_at"), decode_utf8(F.col("content")).alias("xml_text")))


def file_lines(files: DataFrame) -> DataFrame:
    """The lines of each file, numbered from 1. They end at line feeds; a line
    after the last one counts if it holds anything."""
    parts = F.split(decode_utf8_lenient(F.col("content")), "\n", -1)
    lines = F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    return files.select(
        F.col("path").alias("file_name"), F.col("modification_time").alias("arrived_at"), F.posexplode(lines).alias("at", "json_text"),
    ).select("file_name", (F.col("at") + 1).alias("line_no"), "arrived_at", "json_text")


def json_rows(files: DataFrame, ws: Workspace) -> DataFrame:
    lines = file_lines(files)
    return parse_lines(lines, evolve_fields(SchemaStore(ws.spark, ws.path("_schemas", SCHEMA_FILE)), lines))


def backup_rows(files: DataFrame, ws: Workspace) -> DataFrame:
    return land_files(files).withColumn("ingestion_date", utc_date(F.current_timestamp()))


@dataclass(frozen=True)
class Feed:
    """A kind of file: its folder in the drop folder, how its paths start in
    the tables, its bronze table, the rows of its files, the column that names
    a row's file, and which rows are good records."""

    kind: str
    folder: str
    prefix: str
    table: str
    rows: Callable[[DataFrame, Workspace], DataFrame]
    file_column: str
    is_record: str


FEEDS = (
    Feed("XML", "legacy", "", "bronze.network_events_xml", xml_rows, "file_name", "is_alarm"),
    Feed("JSON", "provisioning", "", "bronze.provisioning_events", json_rows, "file_name", "corrupt_record IS NULL"),
    Feed("BACKUP", "backups", "/", "bronze.device_files", backup_rows, "path", "true"),
)


def _land(ws: Workspace, feed: Feed, files: DataFrame, landing: StreamBatch) -> None:
    """Land files (path, modification_time, length, content) and enter them in the ledger."""
    if landing.landed:
        return
    # Each file is opened once, and its rows go to a few files instead of very many.
    files = files.repartition(ws.spark.sparkContext.defaultParallelism).persist()
    rows = landing.write(feed.rows(files, ws), feed.table)
    figures = rows.groupBy(F.col(feed.file_column).alias("path")).agg(
        F.count_if(F.expr(feed.is_record)).alias("records"), F.count_if(~F.expr(feed.is_record)).alias("rejected"))
    landing.write(files.select("path", "length").join(figures, "path", "left").select(
        F.lit(feed.kind).alias("kind"), "path", F.col("length").alias("size_bytes"),
        F.coalesce("records", F.lit(0)).alias("records"), F.coalesce("rejected", F.lit(0)).alias("rejected")), LEDGER)
    landing.finish()
    files.unpersist()


def _land_empty_files(ws: Workspace, feed: Feed, folder: str, root: str, name: Callable) -> None:
    """Land files without content, which Spark's file sources pass over."""
    stream = f"empty-{feed.kind}"
    landing = StreamBatch(ws, stream, last_landed(ws, stream) + 1)
    entered = ws.table(LEDGER).where((F.col("kind") == feed.kind) & (F.col(LANDING) != landing.key))
    start = F.lit(root if feed.prefix else f"{root}/")
    found = new_empty_files(ws.spark, folder, entered.select(F.concat(start, "path").alias("path")))
    if found:
        rows = [(p, dt.datetime.fromtimestamp(ms / 1000, tz=dt.timezone.utc), 0, b"") for p, ms in found]
        _land(ws, feed, ws.spark.createDataFrame(rows, FILE_SCHEMA).select(
            name(F.col("path")).alias("path"), F.col("modificationTime").alias("modification_time"), "length", "content"), landing)


@contextmanager
def _few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Let Spark look up the files of a batch in a few tasks, not in one for each file."""
    tasks = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, min(int(tasks), 4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, tasks)


def land_drop_folder(ws: Workspace, folder: str, max_files_per_trigger: int = 10_000) -> DataFrame:
    """Land every new file of ``folder`` once and return the whole ledger: per
    file its kind, path, size, and how many records it gave and had rejected.

    A file that cannot be parsed is rejected as a whole (XML) or by line
    (JSON) and does not stop the others. A run after a stop takes up where
    the last one ended; a run without new files changes nothing.
    """
    spark = ws.spark
    create_table(ws, LEDGER, spark.createDataFrame([], LEDGER_SCHEMA).schema)
    root = shared_files.full_path(spark, folder)
    for feed in FEEDS:
        source = os.path.join(root, feed.folder)
        if not shared_files.exists(spark, source):
            continue
        checkpoint = ws.checkpoint(f"landing_zone_{feed.folder}")

        def name(path):
            return F.concat(F.lit(feed.prefix), F.substring(path, len(root) + 2, 1 << 20))

        def write(batch: DataFrame, batch_id: int) -> None:
            files = batch.select(name(F.col("path")).alias("path"), F.col("modificationTime").alias("modification_time"), "length", "content")
            _land(ws, feed, files, StreamBatch(ws, stream_id(ws, checkpoint), batch_id))

        stream = (
            spark.readStream.format("binaryFile").schema(FILE_SCHEMA).option("recursiveFileLookup", "true")
            .option("maxFilesPerTrigger", max_files_per_trigger).load(source))
        with _few_listing_tasks(spark):
            query = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
            query.awaitTermination()
            _land_empty_files(ws, feed, source, root, name)
        if ws.location(feed.table) is not None:
            ws.register(feed.table, ws.location(feed.table), [LANDING])
    ws.register(LEDGER, ws.location(LEDGER), [LANDING])
    return ws.table(LEDGER).select(*LEDGER_COLUMNS)
