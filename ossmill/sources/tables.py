"""Source tables as the landing jobs receive them, one Parquet dataset each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ossmill.sources import shared_files

SOURCE_TABLES = (
    "network_elements",
    "elements_prior",
    "circuits",
    "customers",
    "services",
    "trouble_tickets",
    "alarm_messages",
    "alarm_xml",
    "provisioning_events",
    "crm_accounts",
    "device_files",
    "file_manifest",
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one source table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


class Sources:
    """Lazy accessor for the source tables of one folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_TABLES:
            return read_source(self.spark, self.data_dir, name)
        raise AttributeError(name)

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)


def stream_place(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """Folder, and filter for its file names, by which a stream reads a source
    table: its own folder if it has one, else its single file in ``data_dir``."""
    path = table_path(data_dir, name)
    return (path, None) if shared_files.is_folder(spark, path) else (data_dir, f"{name}.parquet")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster runs in
    parallel (one large file in one row group) so the parsing after it uses
    every core. Scans that are already split pass through unchanged, so on
    large inputs this adds nothing. Round-robin repartitioning sorts first,
    so a retried task gets the same rows."""
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
