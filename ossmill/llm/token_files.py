"""Write documents as flat files of token ids, and read them back.

A shard is two files: `<name>.ids`, the ids of its documents one after another
as little-endian unsigned integers (16 bits if the vocabulary allows, else
32), and `<name>.offsets`, 64-bit positions where each document begins, with
the end as one more. Shards hold ascending ranges of document ids; the
position of a shard's first id in the whole corpus is a prefix sum over shards.
Files go to the shared folder. Local files are memory-mapped when read.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from ossmill.config import new_run_dir
from ossmill.llm.arrays import text_slices
from ossmill.llm.tokens import encoder

END_OF_TEXT = 0


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{os.path.abspath(folder)}")


def _write_shard(folder: str, tokenizer_file: str, end_id: int):
    """Encode one sorted partition into a shard; yields a row per document with its place in the shard."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(tokenizer_file)
        kind = np.dtype("<u2" if max(tokens.vocabulary_size, end_id + 1) <= 1 << 16 else "<u4")
        # Each attempt of a task writes files of its own, and only the rows of one that ends well name them.
        store, path = _open_folder(folder)
        name, ids_file, place, starts = uuid.uuid4().hex, None, 0, []
        for batch in text_slices(batches, rows=2000):
            ids, offsets = tokens.encode(batch.column("text"))
            with_ends = np.insert(ids, offsets[1:], end_id).astype(kind)
            if ids_file is None:
                store.create_dir(path, recursive=True)
                ids_file = store.open_output_stream(f"{path}/{name}.ids")
            ids_file.write(with_ends.tobytes())
            own = place + offsets[:-1] + np.arange(len(batch))
            starts.append(own)
            place += len(with_ends)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([name] * len(batch), pa.string()), pa.array(np.arange(len(batch)) + sum(map(len, starts[:-1])))],
                names=["id", "shard", "position"])
        if ids_file is not None:
            ids_file.close()
            with store.open_output_stream(f"{path}/{name}.offsets") as out:
                out.write(np.append(np.concatenate(starts), place).astype("<i8").tobytes())

    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int = END_OF_TEXT) -> DataFrame:
    """Write all texts in ascending id order and return the index: id, shard, position (of the document in it).

    Every text, also a null or empty one, ends with `end_id`. Rows without an id come first, and rows that
    share an id stay next to each other. An empty table writes no shard. Other columns are not read.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    schema = StructType([rows.schema["id"], StructField("shard", StringType()), StructField("position", LongType())])
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(_write_shard(f"{folder}/shards", tokenizer_file, end_id), schema).write.parquet(f"{folder}/index")
    return spark.read.schema(schema).parquet(f"{folder}/index")


def _read(folder: str, name: str) -> np.ndarray:
    store, path = _open_folder(folder)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(f"{path}/{name}", dtype=np.uint8, mode="r")
    with store.open_input_file(f"{path}/{name}") as file:
        return np.frombuffer(file.read(), np.uint8)


def read_token_files(index: DataFrame, folder: str, width: int) -> DataFrame:
    """The documents of the index as the files have them: id, shard, shard_start, n_tokens and ids (32-bit, little-endian).

    `width` is the number of bytes of an id in the files.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for whole in batches:
            for at in range(0, len(whole), 2000):
                batch = whole.slice(at, 2000)
                starts, sizes, ids = [], [], []
                for shard, position in zip(batch.column("shard").to_pylist(), batch.column("position").to_pylist()):
                    if shard not in opened:
                        opened = {shard: (_read(f"{folder}/shards", f"{shard}.ids").view(f"<u{width}"),
                                          _read(f"{folder}/shards", f"{shard}.offsets").view("<i8"))}
                    tokens, offsets = opened[shard]
                    start, end = offsets[position:position + 2].tolist()
                    starts.append(start)
                    sizes.append(end - start)
                    ids.append(tokens[start:end].astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("shard"), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary())],
                    names=["id", "shard", "shard_start", "n_tokens", "ids"])

    schema = StructType([index.schema["id"], StructField("shard", StringType()), StructField("shard_start", LongType()),
                         StructField("n_tokens", LongType()), StructField("ids", BinaryType())])
    return index.mapInArrow(read, schema)


def with_corpus_start(documents: DataFrame) -> DataFrame:
    """Add `start`, the number of ids before each document in the whole corpus, to documents read from shards.

    Shards are few, so their prefix sum is one small window.
    """
    shards = documents.groupBy("shard").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.sum("n_tokens").alias("size"))
    before = F.coalesce(F.sum("size").over(Window.orderBy(F.asc_nulls_first("first"), F.asc_nulls_first("last")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    bases = shards.select("shard", before.alias("base"))
    return documents.join(F.broadcast(bases), "shard").withColumn("start", F.col("base") + F.col("shard_start"))


def token_digest(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the token files, read them back and report each document's start, length and checksum of ids."""
    folder = new_run_dir(docs.sparkSession, "token-files")
    vocabulary = encoder(tokenizer_file).vocabulary_size
    index = write_token_files(docs, folder, tokenizer_file, id_col, text_col)
    read = read_token_files(index, folder, 2 if vocabulary <= 1 << 16 else 4)
    digest = read.select("id", "shard", "shard_start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    digest.write.parquet(f"{folder}/digest")
    found = with_corpus_start(docs.sparkSession.read.parquet(f"{folder}/digest"))
    return found.select(F.col("id").alias(id_col), "start", "n_tokens", "ids_crc32")
