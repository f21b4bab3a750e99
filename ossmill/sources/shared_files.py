"""Small files in the shared folder, such as pointers and stored schemas.

They go through Spark's own file systems, so a folder may be a plain path or a
URI (`hdfs:`, `s3a:`, `file:`), as for the tables beside them.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def _open(spark: SparkSession, path: str):
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    where = hadoop.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    store, where = _open(spark, path)
    return store.exists(where)


def is_folder(spark: SparkSession, path: str) -> bool:
    store, where = _open(spark, path)
    return store.exists(where) and store.getFileStatus(where).isDirectory()


def full_path(spark: SparkSession, path: str) -> str:
    """The path as Spark's file sources report it, with its file system."""
    store, where = _open(spark, path)
    return store.makeQualified(where).toString()


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, sorted; none if the folder is missing."""
    store, where = _open(spark, path)
    return sorted(f.getPath().getName() for f in store.listStatus(where)) if store.exists(where) else []


def new_empty_files(spark: SparkSession, folder: str, known: DataFrame) -> list[tuple[str, int]]:
    """Path and modification time (ms) of the empty files under ``folder`` whose
    ``path`` is not in ``known``. Only unknown files are looked at one by one,
    so ``known`` should have those with content."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)._jdf.inputFiles()
    # One call for all names. They are URIs, so they hold no line feeds; paths write "file:///" as "file:/".
    names = spark.sparkContext._jvm.org.apache.hadoop.util.StringUtils.join("\n", found)
    paths = spark.createDataFrame([(unquote(n.replace(":///", ":/", 1)),) for n in names.split("\n") if n], "path string")
    states = []
    for row in paths.join(known, "path", "left_anti").toLocalIterator():
        store, where = _open(spark, row["path"])
        state = store.getFileStatus(where)
        if state.getLen() == 0:
            states.append((row["path"], state.getModificationTime()))
    return states


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, or None if it is missing."""
    store, where = _open(spark, path)
    if not store.exists(where):
        return None
    stream = store.open(where)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file whole under another name, then let it take the place of ``path``."""
    sc = spark.sparkContext
    hadoop = sc._jvm.org.apache.hadoop.fs
    store, new = _open(spark, f"{path}.{uuid.uuid4().hex[:8]}")
    stream = store.create(new, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    rename = getattr(hadoop, "Options$Rename")
    options = sc._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    files = hadoop.FileContext.getFileContext(store.getUri(), sc._jsc.hadoopConfiguration())
    files.rename(new, hadoop.Path(path), options)
