"""Devices' current configurations against what is standard for their type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ossmill.functions.parsing import decode_utf8_lenient
from ossmill.operators.files import device_of


def config_entries(text: Column) -> Column:
    """Distinct (section, line) pairs of a configuration, each as section, line feed, line.

    A line that starts with a space or tab belongs to the section of the
    nearest line above that does not. All other lines, and indented lines
    before the first section, have the section ''. White space at line ends
    and empty lines do not count.
    """
    lines = F.filter(F.transform(F.split(text, "\n", -1), lambda line: F.rtrim(line, F.lit(" \t\r"))), lambda line: line != "")
    # A block is a section's line with the indented lines below it.
    blocks = F.transform(F.split(F.array_join(lines, "\n"), r"\n(?![ \t])", -1), lambda block: F.split(block, "\n", -1))

    def entries(block: Column) -> Column:
        section = F.when(block[0].rlike(r"^[ \t]"), F.lit("")).otherwise(block[0])
        return F.transform(block, lambda line, k: F.concat(F.when(k == 0, F.lit("")).otherwise(section), F.lit("\n"), line))

    none = F.array().cast("array<string>")
    return F.when(F.size(lines) > 0, F.array_distinct(F.flatten(F.transform(blocks, entries)))).otherwise(none)


def current_files(files: DataFrame) -> DataFrame:
    """Each device's last backup by time, then path, with its text."""
    last = F.max(F.struct("modification_time", "path", "content")).alias("file")
    return files.groupBy(device_of(F.col("path")).alias("element_id")).agg(last).select(
        "element_id", F.coalesce(decode_utf8_lenient(F.col("file.content")), F.lit("")).alias("text"))


def config_compliance(files: DataFrame, inventory: DataFrame, percent: int = 80) -> DataFrame:
    """Per device of the inventory, the lines it lacks of those that at least ``percent`` of its type's devices have."""
    types = inventory.select("element_id", "element_type")
    devices = current_files(files).join(types, "element_id").select("element_id", "element_type", config_entries(F.col("text")).alias("entries"))
    sizes = devices.groupBy("element_type").agg(F.count(F.lit(1)).alias("devices"))
    shared = devices.select("element_type", F.explode("entries").alias("entry")).groupBy("element_type", "entry").agg(F.count(F.lit(1)).alias("having"))
    # One row per type. Its standard is at most 100 / percent times as long as the type's mean configuration.
    standard = (
        shared.join(sizes, "element_type")
        .where(F.col("having") * 100 >= F.col("devices") * percent)
        .groupBy("element_type")
        .agg(F.collect_list("entry").alias("standard"))
    )
    expected = F.coalesce("standard", F.array().cast("array<string>"))
    return (
        devices.join(F.broadcast(standard), "element_type", "left")
        .withColumn("missing", F.sort_array(F.array_except(expected, F.col("entries"))))
        .select(
            "element_id",
            "element_type",
            F.size(expected).cast("long").alias("standard_lines"),
            F.size("missing").cast("long").alias("missing_lines"),
            "missing",
        )
    )
