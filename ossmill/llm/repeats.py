"""Find windows of a text that also start elsewhere in a corpus.

A window is a fixed number of consecutive units (bytes or words). Comparing
all windows of a corpus would move many times its size, so windows are first
gathered in runs: consecutive windows whose smallest hashed gram is the same one (the first, if
equal grams tie). The smallest gram depends on a window's content alone, so equal windows lie in
runs with equal grams, wherever they are. Hence:

- a run whose gram occurs in no other run has no repeated window;
- a run whose whole text equals another run's has repeated windows only;
- what remains, mostly at the edges of copied passages, is open, and its
  windows are compared one by one.

Runs and windows compare by 64-bit hashes next to a second 64-bit key, so
different ones are taken for equal about once in 10**19 pairs that share the key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ossmill.config import new_run_dir
from ossmill.llm.arrays import BLOCK, RangeHash, sliding_minimum

#: Two hashes of a row's id and text, and the unit where a part of the text begins (0 for whole texts).
KEY = ["k1", "k2", "part"]


def row_key(id_col: str, text_col: str) -> list[Column]:
    """k1 and k2, 96 bits that stand for a row's id and text."""
    both = [F.col(f"`{id_col}`"), F.col(f"`{text_col}`")]
    return [F.xxhash64(F.lit(1), *both).alias("k1"), F.hash(*reversed(both)).alias("k2")]


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """id, text and key of every row. Rows equal in id and text share a key and any result."""
    return docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"), *row_key(id_col, text_col), F.lit(0).alias("part"))


def window_runs(
    codes: Callable[[int, int], np.ndarray], offsets: np.ndarray, window: int, gram: int
) -> tuple[np.ndarray, ...]:
    """All runs of texts laid out one after another, `codes(a, b)` giving the units from a to b.

    Returns text number, first window's start within the text, number of windows, gram and text hash.
    """
    found = []
    total = int(offsets[-1])
    for at in range(0, total - window + 1, BLOCK):
        to = min(total, at + BLOCK + window - 1)
        hashes = RangeHash(codes(at, to))
        grams = hashes.windows(gram)
        least = sliding_minimum(grams, window - gram + 1)
        a, b = np.searchsorted(offsets, [at, to])
        fits = np.ones(len(least), dtype=bool)
        cut = offsets[max(0, a - 1):b + 1]
        for_cut = np.zeros(len(least) + 1, dtype=np.int64)
        np.add.at(for_cut, np.clip(cut - window + 1 - at, 0, len(least)), 1)
        np.add.at(for_cut, np.clip(cut - at, 0, len(least)), -1)
        fits = np.cumsum(for_cut[:-1]) <= 0
        # A new run also begins where the first of several equal least grams drops out of the window.
        other = (least[1:] != least[:-1]) | (grams[:len(least) - 1] == least[:-1])
        new = fits.copy()
        new[1:] &= ~fits[:-1] | other
        starts = np.flatnonzero(new)
        if not len(starts):
            continue
        last = fits.copy()
        last[:-1] &= ~fits[1:] | other
        ends = np.flatnonzero(last) + 1
        text = np.searchsorted(offsets, starts + at, "right") - 1
        found.append((text, starts + at - offsets[text], ends - starts, least[starts], hashes.ranges(starts, ends + window - 1)))
    if not found:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none, none, none
    return tuple(np.concatenate(x).astype(np.int64) for x in zip(*found))


KEY_SCHEMA = "k1 long, k2 int, part int"
SPAN_SCHEMA = f"{KEY_SCHEMA}, start int, n int"
RUN_SCHEMA = f"{SPAN_SCHEMA}, gram long, content long"


def key_arrays(batch: pa.RecordBatch, rows: np.ndarray) -> list[pa.Array]:
    return [pa.array(np.asarray(batch.column(k))[rows]) for k in KEY]


def run_rows(batch: pa.RecordBatch, found: tuple[np.ndarray, ...]) -> pa.RecordBatch:
    """Rows of RUN_SCHEMA for the runs found in a batch with the key columns."""
    text, start, n, gram, content = found
    return pa.RecordBatch.from_arrays(
        [*key_arrays(batch, text), pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32)), pa.array(gram), pa.array(content)],
        names=[*KEY, "start", "n", "gram", "content"])


def sort_out(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(settled, open): the runs that repeat as a whole, and those whose windows must be compared.

    `found` has RUN_SCHEMA. Open runs include one of each group of whole copies if other runs
    share its gram, as their windows may equal its own. Both results are read from tables in the
    shared folder. Open runs carry `same_gram`, the number of runs with their gram.
    """
    spark, folder = found.sparkSession, new_run_dir(found.sparkSession, "repeated-runs")
    # The runs are found twice rather than written: they are many, and most are dropped at once.
    grams = found.groupBy("gram").agg(F.count(F.lit(1)).alias("same_gram")).where("same_gram > 1")
    found.join(grams, "gram").write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    contents = shared.groupBy("gram", "content").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct(*KEY, "start", "n")).alias("one"), F.first("same_gram").alias("same_gram"))
    contents.write.parquet(f"{folder}/contents")
    contents = spark.read.parquet(f"{folder}/contents")
    copied = contents.where("copies > 1").select("gram", "content")
    settled = shared.join(copied, ["gram", "content"]).select(*KEY, "start", "n")
    undecided = contents.where("copies < same_gram").select("one.*", "gram", "same_gram")
    return settled, undecided


def whole_text(spans: DataFrame) -> DataFrame:
    """Spans of text parts as spans of the texts."""
    return spans.select("k1", "k2", F.lit(0).alias("part"), (F.col("part") + F.col("start")).alias("start"), "n")


def by_text(spans: DataFrame, name: str = "spans") -> DataFrame:
    """One row per text key with its (start, n) list, which a text's length bounds."""
    return spans.groupBy(*KEY).agg(F.collect_list(F.struct("start", "n")).alias(name))


def span_arrays(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and n of all spans in a column of (start, n) lists."""
    lengths = np.asarray(column.value_lengths().fill_null(0)).astype(np.int64)
    flat = column.flatten()
    return (np.repeat(np.arange(len(column)), lengths),
            np.asarray(flat.field("start")).astype(np.int64), np.asarray(flat.field("n")).astype(np.int64))


def covered(total: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of `total` units lie in any of the spans."""
    depth = np.zeros(total + 1, dtype=np.int32)
    np.add.at(depth, starts, 1)
    np.add.at(depth, ends, -1)
    return np.cumsum(depth[:-1]) > 0


WINDOW_SCHEMA = f"{SPAN_SCHEMA}, lead long, rest long, many boolean"
#: Windows compared within a task before any of them travels.
GATHERED = 400_000


def compare_windows(k1, k2, part, start, lead, rest) -> pa.RecordBatch:
    """WINDOW_SCHEMA: one row per distinct (lead, rest), `many` if it was seen more than once, and
    rows without lead for the other windows seen with it, which are repeated for certain."""
    order = np.lexsort((rest, lead))
    lead, rest = lead[order], rest[order]
    new = np.ones(len(lead), dtype=bool)
    new[1:] = (lead[1:] != lead[:-1]) | (rest[1:] != rest[:-1])
    many = ~np.append(new[1:], True)
    one = np.ones(len(lead), dtype=np.int32)
    return pa.RecordBatch.from_arrays(
        [*(pa.array(x[order]) for x in (k1, k2, part, start.astype(np.int32))), pa.array(one), pa.array(lead, mask=~new), pa.array(rest), pa.array(many)],
        names=[*KEY, "start", "n", "lead", "rest", "many"])


def distinct_windows(blocks: Iterator[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
    """`compare_windows` over a task's blocks, so that a frequent window travels once per that many windows."""
    held, size = [], 0
    for block in blocks:
        held.append(block)
        size += len(block[0])
        if size >= GATHERED:
            yield compare_windows(*map(np.concatenate, zip(*held)))
            held, size = [], 0
    if size:
        yield compare_windows(*map(np.concatenate, zip(*held)))


def equal_neighbours(lead: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """Of sorted rows, those that equal the row before or after them."""
    same = np.zeros(len(lead) + 1, dtype=bool)
    same[1:-1] = (lead[1:] == lead[:-1]) & (rest[1:] == rest[:-1])
    return same[1:] | same[:-1]
