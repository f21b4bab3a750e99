"""Pack documents into as few training sequences of fixed length as best fit finds.

Pieces are placed from the longest to the shortest, each in the sequence whose
gap is the smallest that holds it. This runs in bulk steps: pieces of equal
length are alike, and so are sequences with equal gaps. In a step, all pieces
of a length sweep the gaps in order; the next gap class that is large enough
takes as many as fit, the rank of a piece among those of its length tells which
sequence it gets, the gaps shrink, and the sweep goes on with what is left.

The plan thus depends on the number of pieces per length only. It has a row
per length and gap class that met, which the sequence length bounds, and every
piece looks up its place by its length and rank.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from ossmill.config import new_run_dir
from ossmill.llm.arrays import text_slices
from ossmill.llm.tokens import encoder

CAPACITY = 1024
END_OF_TEXT = 2
#: Bytes of text that a task encodes at a time.
SLICE_BYTES = 2 << 20


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first rank, number, first sequence, offset, pieces per sequence).

    The pieces of a row fill one sequence after another, `pieces per sequence` in each from `offset` on.
    """
    plan, sequences = [], 0
    gaps: list[int] = []  # sizes with sequences, ascending
    ranges: dict[int, list[tuple[int, int]]] = {}  # gap: (first sequence, number)

    def keep(gap: int, first: int, number: int) -> None:
        if gap and number:
            if gap not in ranges:
                insort(gaps, gap)
            ranges.setdefault(gap, []).append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                first, number = ranges[gap].pop()
                if not ranges[gap]:
                    del ranges[gap]
                    gaps.pop(at)
            else:
                gap, first = capacity, sequences
                number = -(-left // (capacity // length))
                sequences += number
            each = gap // length
            full = min(number, left // each)
            if full:
                plan.append((length, rank, full * each, first, capacity - gap, each))
                keep(gap - each * length, first, full)
                rank, left = rank + full * each, left - full * each
            if full < number and left:
                plan.append((length, rank, left, first + full, capacity - gap, left))
                keep(gap - left * length, first + full, 1)
                full, left = full + 1, 0
            keep(gap, first + full, number - full)
    return plan


def _cut(tokenizer_file: str, capacity: int, end_id: int):
    """Encode documents and cut them into pieces, ranked among those of equal length in this task."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, task, seen = encoder(tokenizer_file), TaskContext.get().partitionId(), np.zeros(capacity + 1, dtype=np.int64)
        for batch in text_slices(batches, rows=2000, size=SLICE_BYTES):
            ids, offsets = tokens.encode(batch.column("text"))
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
            offsets = offsets + np.arange(len(offsets))
            sizes = np.diff(offsets)
            pieces = -(-sizes // capacity)
            of = np.repeat(np.arange(len(batch)), pieces)
            piece = np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first = sizes - (pieces - 1) * capacity
            start = np.where(piece == 0, 0, first[of] + (piece - 1) * capacity)
            length = np.where(piece == 0, first[of], capacity)
            order = np.argsort(length, kind="stable")
            number = np.bincount(length, minlength=capacity + 1)
            rank = np.empty(len(of), dtype=np.int64)
            rank[order] = np.arange(len(of)) - np.repeat(np.cumsum(number) - number, number)
            rank += seen[length]
            seen += number
            raw, begin = memoryview(ids.tobytes()), (offsets[of] + start) * 4
            sums = [zlib.crc32(raw[a:b]) for a, b in zip(begin.tolist(), (begin + length * 4).tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(of)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(sums, pa.int64()),
                 pa.array(np.full(len(of), task, np.int32)), pa.array(rank)],
                names=["id", "piece", "start", "length", "ids_crc32", "task", "rank"])

    return cut


def _place(sent):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = sent.value
        keys = plan[:, 0] << 44 | plan[:, 1]
        for batch in batches:
            length, rank = (np.asarray(batch.column(c)) for c in ("length", "rank"))
            row = plan[np.searchsorted(keys, length << 44 | rank, "right") - 1]
            inside = rank - row[:, 1]
            columns = [batch.column(c) for c in ("id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(row[:, 3] + inside // row[:, 5]), pa.array(row[:, 4] + inside % row[:, 5] * length)],
                names=["id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return place


def pack(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
         capacity: int = CAPACITY, end_id: int = END_OF_TEXT) -> DataFrame:
    """Per piece: document id, piece, start, length, ids_crc32, sequence_id and offset in the sequence.

    A document is its token ids and `end_id`; a null or empty text is `end_id` alone. Only documents longer
    than a sequence are cut, the first piece taking the rest. Repeated rows are packed one by one. Other
    columns are not read. An empty table gives no rows.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "packing")
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    piece = [rows.schema["id"], StructField("piece", IntegerType()), *(StructField(c, LongType()) for c in ("start", "length", "ids_crc32"))]
    schema = StructType([*piece, StructField("task", IntegerType()), StructField("rank", LongType())])
    rows.mapInArrow(_cut(tokenizer_file, capacity, end_id), schema).write.parquet(f"{folder}/pieces")
    pieces = spark.read.schema(schema).parquet(f"{folder}/pieces")
    tasks = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    bases = tasks.select("length", "task", F.coalesce(before, F.lit(0)).alias("base"))
    counts = {r["length"]: r["n"] for r in tasks.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = np.array(sorted(plan_packing(counts, capacity)), dtype=np.int64).reshape(-1, 6)
    ranked = pieces.join(bases, ["length", "task"]).withColumn("rank", F.col("rank") + F.col("base")).drop("task", "base")
    placed = ranked.mapInArrow(_place(spark.sparkContext.broadcast(plan)), StructType([*piece, StructField("sequence_id", LongType()), StructField("offset", LongType())]))
    return placed.withColumnRenamed("id", id_col)
