"""Layered catalog tables (bronze, silver, gold, metrics) stored as Parquet.

Every write goes to a fresh version folder and the catalog entry is then
pointed at it. That gives a full replace of all partitions and schema on
overwrite, lets a job rewrite a table it reads (staging plus swap), and never
deletes data. The swap is two catalog statements, so it is not atomic: a
reader between them may see the table missing.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ossmill.config import new_run_dir
from ossmill.sources import shared_files

LAYERS = ("bronze", "silver", "gold", "metrics")


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


class Workspace:
    """Table storage of one run under the cluster's shared folder."""

    def __init__(self, spark: SparkSession, root: str | None = None, label: str = "run"):
        self.spark = spark
        self.root = root or new_run_dir(spark, label)
        self._versions: dict[str, str] = {}

    # -- locations -------------------------------------------------------
    def path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    def checkpoint(self, name: str) -> str:
        return self.path("_checkpoints", name)

    def table_root(self, name: str) -> str:
        layer, table = name.split(".", 1)
        return self.path(layer, table)

    def location(self, name: str) -> str | None:
        """Folder of the current version of a table, if written. A workspace
        opened again on the same root (a restarted job) finds it through the
        table's pointer file."""
        if name not in self._versions:
            pointer = shared_files.read_text(self.spark, os.path.join(self.table_root(name), "_current"))
            if pointer is not None:
                self._versions[name] = pointer.strip()
        return self._versions.get(name)

    def _point(self, name: str, location: str) -> None:
        shared_files.write_text(self.spark, os.path.join(self.table_root(name), "_current"), location)

    def partition_columns(self, name: str) -> list[str]:
        """Columns that the current version of a table is partitioned by, outermost first."""
        columns, folder = [], self.location(name)
        while inner := next((f for f in shared_files.folder_names(self.spark, folder) if "=" in f), None):
            columns.append(inner.split("=")[0])
            folder = os.path.join(folder, inner)
        return columns

    def schema(self, name: str) -> T.StructType | None:
        """The stored schema of a table that grows with its feed, if it is one."""
        text = shared_files.read_text(self.spark, os.path.join(self.table_root(name), "_schema"))
        return None if text is None else T.StructType.fromJson(json.loads(text))

    def keep_schema(self, name: str, schema: T.StructType) -> None:
        """Store a table's schema, so that files written before a column came read it as NULL."""
        shared_files.write_text(self.spark, os.path.join(self.table_root(name), "_schema"), schema.json())

    def _ensure_db(self, name: str) -> None:
        db = name.split(".", 1)[0]
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{self.path('_catalog', db + '.db')}'"
        )

    def register(self, name: str, location: str, partition_by: Sequence[str] = ()) -> None:
        """Point catalog table ``name`` at a Parquet folder (the swap)."""
        self._ensure_db(name)
        self.spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
        schema = self.schema(name)
        columns, parts = "", ""
        if schema is not None:
            columns = "(" + ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema) + ")"
            parts = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
        self.spark.sql(f"CREATE TABLE {_quote(name)} {columns} USING parquet {parts} LOCATION '{location}'")
        if partition_by:
            self.spark.catalog.recoverPartitions(name)
        self._versions[name] = location
        self._point(name, location)

    # -- writes ----------------------------------------------------------
    def overwrite(
        self,
        df: DataFrame,
        name: str,
        partition_by: Sequence[str] = (),
        max_records_per_file: int | None = None,
    ) -> DataFrame:
        """Replace a table's rows, partitions and schema; return it as read back."""
        location = os.path.join(self.table_root(name), f"v-{uuid.uuid4().hex[:12]}")
        writer = df.write.mode("overwrite").format("parquet")
        if max_records_per_file:
            writer = writer.option("maxRecordsPerFile", max_records_per_file)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(location)
        if self.schema(name) is not None:
            self.keep_schema(name, df.schema)
        self.register(name, location, partition_by)
        return self.table(name)

    def append(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
        """Append rows with the table's fixed schema."""
        location = self.location(name)
        if location is None:
            return self.overwrite(df, name, partition_by)
        writer = df.write.mode("append").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(location)
        self.register(name, location, partition_by)
        return self.table(name)

    def create_view(self, name: str, select_sql: str) -> DataFrame:
        """Publish a query as a catalog view."""
        self._ensure_db(name)
        self.spark.sql(f"CREATE OR REPLACE VIEW {_quote(name)} AS {select_sql}")
        return self.spark.table(name)

    def table(self, name: str) -> DataFrame:
        """A table as this run wrote it: read from its own version folder, so
        another run re-pointing the catalog name meanwhile does not change
        what this run reads. Tables this run did not write come from the
        catalog."""
        location = self.location(name)
        if location is None:
            return self.spark.table(name)
        schema = self.schema(name)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(location)
