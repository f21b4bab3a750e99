"""Remove long byte strings that occur more than once in a corpus.

A byte goes if any string of `window` bytes that covers it also starts
elsewhere, in the same text or another. Suffixes of all texts are sorted, and
a suffix repeats if its first `window` bytes equal those of a neighbour.
Most suffixes are settled before that by `repeats`, in two steps; the open ones are dealt to
range partitions by sampled splitters of their leading bytes, each partition
is sorted by multikey quicksort, and neighbours are compared. Splitters are
whole suffixes, so equal suffixes never lie on both sides of a boundary.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from ossmill.config import new_run_dir
from ossmill.llm import passage_dedup, repeats
from ossmill.llm.arrays import BYTE_CODES, RangeHash, ragged, text_bytes, text_slices, words_of

WINDOW = 400
#: Bytes of the grams that gather windows in runs. Longer grams leave fewer windows open but make more runs,
#: so the second one is used only where the first left windows open.
GRAMS = (100, 330)

#: Text bytes that a task works on at a time. Cutting takes about 40 times as much for its arrays.
SLICE_BYTES = 1 << 20


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return text_slices(batches, size=SLICE_BYTES)


def _find_runs(window: int, gram: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            found = repeats.window_runs(lambda a, b: BYTE_CODES[data[a:b]], offsets, window, gram)
            yield repeats.run_rows(batch, found)

    return find


def _pack(window: int):
    """The bytes of open runs, each as a text part of its own."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            row, start, n = repeats.span_arrays(batch.column("spans"))
            at, raw = offsets[row] + start, data.tobytes()
            parts = [raw[a:b] for a, b in zip(at.tolist(), (at + n + window - 1).tolist())]
            keys = repeats.key_arrays(batch, row)[:2]
            yield pa.RecordBatch.from_arrays([*keys, pa.array(start.astype(np.int32)), pa.array(parts, pa.binary())], names=[*repeats.KEY, "text"])

    return pack


def _suffixes(window: int):
    """The suffixes that start in open runs: their first 8 bytes as an ordered number, and a hash of the window."""
    def blocks(batches):
        for batch in _slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            keys = [np.asarray(batch.column(k)) for k in repeats.KEY]
            row, start, n = repeats.span_arrays(batch.column("spans"))
            at = offsets[row] + start
            for k in range(0, len(row), 2000):
                part = slice(k, k + 2000)
                length = n[part] + window - 1
                text = data[ragged(at[part], length)]
                own = np.cumsum(length) - length
                first = ragged(own, n[part])
                hashes = RangeHash(BYTE_CODES[text]).windows(window)[first]
                lead = np.zeros(len(first), dtype=np.uint64)
                for byte in range(min(8, window)):
                    lead = (lead << np.uint64(8)) | text[first + byte]
                of = np.repeat(row[part], n[part])
                yield (*(key[of] for key in keys), ragged(start[part], n[part]),
                       (lead ^ np.uint64(1 << 63)).view(np.int64), hashes.view(np.int64))

    return lambda batches: repeats.distinct_windows(blocks(batches))


def multikey_order(*characters: np.ndarray) -> np.ndarray:
    """The order of rows by their characters: only rows that tie so far are sorted by the next one."""
    order = np.argsort(characters[0], kind="stable")
    tied = characters[0][order]
    group = np.cumsum(np.concatenate([[True], tied[1:] != tied[:-1]])) if len(order) else order
    for character in characters[1:]:
        size = np.bincount(group, minlength=1)[group] > 1
        rows = np.flatnonzero(size)
        order[rows] = order[rows][np.lexsort((character[order[rows]], group[rows]))]
        value = character[order]
        group = np.cumsum(np.concatenate([[True], (group[1:] != group[:-1]) | (value[1:] != value[:-1])])) if len(order) else order
    return order


def _repeated_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of one partition and keep those that equal a neighbour."""
    held = list(batches)
    if not held:
        return
    bucket = pa.Table.from_batches(held)
    lead, rest = (bucket.column(c).to_numpy() for c in ("lead", "rest"))
    order = multikey_order(lead, rest)
    same = repeats.equal_neighbours(lead[order], rest[order])
    yield from bucket.select([*repeats.KEY, "start", "n"]).take(pa.array(np.sort(order[same]))).to_batches()


#: Suffixes per range partition; a row takes about 100 bytes while it is sorted.
BUCKET = 500_000


def repeated_spans(docs: DataFrame, window: int = WINDOW, grams: tuple[int, int] = GRAMS) -> DataFrame:
    """k1, k2, part, start, n: runs of n windows that also start elsewhere. `docs` is `repeats.keyed`."""
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "suffixes")
    texts = docs.select(*repeats.KEY, "text")
    settled, undecided = repeats.sort_out(texts.mapInArrow(_find_runs(window, grams[0]), repeats.RUN_SCHEMA))
    repeats.by_text(undecided).join(texts, repeats.KEY).mapInArrow(
        _pack(window), f"{repeats.KEY_SCHEMA}, text binary").write.parquet(f"{folder}/parts")
    parts = spark.read.parquet(f"{folder}/parts")
    settled_parts, undecided = repeats.sort_out(parts.mapInArrow(_find_runs(window, grams[1]), repeats.RUN_SCHEMA))
    repeats.by_text(undecided).join(parts, repeats.KEY).mapInArrow(_suffixes(window), repeats.WINDOW_SCHEMA).write.parquet(f"{folder}/suffixes")
    suffixes = spark.read.schema(repeats.WINDOW_SCHEMA).parquet(f"{folder}/suffixes")
    to_sort = suffixes.where(F.col("lead").isNotNull())
    buckets = max(1, math.ceil(to_sort.count() / BUCKET))
    compared = to_sort.repartitionByRange(buckets, "lead", "rest").mapInArrow(_repeated_suffixes, repeats.SPAN_SCHEMA)
    certain = suffixes.where("lead is null or many").select(*repeats.KEY, "start", "n")
    in_parts = settled_parts.unionByName(certain).unionByName(compared)
    return settled.unionByName(repeats.whole_text(in_parts))


def _cut(window: int, whole_characters: bool, words: int = 0):
    """Cut the runs in `spans` and, if `words` is given, the runs of windows of that many words in `passages`."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            row, start, n = repeats.span_arrays(batch.column("spans"))
            at = offsets[row] + start
            gone = repeats.covered(len(data), at, at + n + window - 1)
            if words:
                _, starts, ends, word_offsets = words_of(data, offsets)
                row, start, n = repeats.span_arrays(batch.column("passages"))
                first = word_offsets[row] + start
                gone |= repeats.covered(len(data), starts[first], ends[first + n + words - 2])
            if whole_characters:
                character = np.cumsum((data & 0xC0) != 0x80, dtype=np.int32)
                gone = np.bincount(character[gone], minlength=int(character[-1]) + 1 if len(data) else 1)[character] > 0
            total = np.concatenate([[0], np.cumsum(gone)])
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            bounds = offsets[:-1][offsets[:-1] < offsets[1:]]
            opens[bounds] = gone[bounds]
            opened = np.concatenate([[0], np.cumsum(opens)])
            removed = np.diff(total[offsets])
            kept = data[~gone].tobytes() if gone.any() else data.tobytes()
            ends = offsets - total[offsets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(offsets)), pa.array(removed),
                 pa.array(np.diff(opened[offsets])), pa.array([kept[a:b] for a, b in zip(ends[:-1], ends[1:])], pa.binary())],
                names=[batch.schema.names[0], "n_bytes", "n_removed", "n_spans", "kept"])

    return cut


def remove_repeated_bytes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, grams: tuple[int, int] = GRAMS
) -> DataFrame:
    """Per row of `docs`: id, n_bytes, n_removed, n_spans (maximal removed runs) and kept (binary: what is left).

    Null and empty texts have no bytes. Texts shorter than the window lose nothing. A row that
    occurs twice is two texts, so each is removed as a copy of the other. Ids may be null or
    repeated. Other columns are not read. An empty table gives no rows.
    """
    rows = repeats.keyed(docs, id_col, text_col)
    return _apply(rows.select("id", "text", *repeats.KEY), repeated_spans(rows, window, grams), window)


def _apply(rows: DataFrame, spans: DataFrame, window: int, whole_characters: bool = False,
           passages: DataFrame | None = None, words: int = 0) -> DataFrame:
    """The first column of `rows`, and what is left of their texts. With
    `whole_characters`, a character that loses a byte goes as a whole."""
    first = rows.schema[0]
    joined = rows.join(repeats.by_text(spans), repeats.KEY, "left")
    if words:
        joined = joined.join(repeats.by_text(passages, "passages"), repeats.KEY, "left")
    schema = StructType([first, *(StructField(c, LongType()) for c in ("n_bytes", "n_removed", "n_spans")), StructField("kept", BinaryType())])
    return joined.select(first.name, "text", "spans", *(["passages"] if words else [])).mapInArrow(_cut(window, whole_characters, words), schema)


def without_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 0) -> DataFrame:
    """`docs` with repeated strings cut from the text. What is left of a character that was cut in two goes as well.

    With `words`, repeated passages of that many words are cut too, also those shorter than
    `WINDOW` bytes. They are compared word by word; the white space around them stays.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col])
    keyed = repeats.keyed(docs, id_col, text_col)
    passages = passage_dedup.repeated_spans(keyed, words) if words else None
    spans = repeated_spans(keyed)
    rows = docs.select(others.alias("others"), F.col(f"`{text_col}`").alias("text"), *repeats.row_key(id_col, text_col), F.lit(0).alias("part"))
    text = F.col("kept").cast("string")
    cut = _apply(rows, spans, WINDOW, whole_characters=True, passages=passages, words=words)
    return cut.select(*(text.alias(c) if c == text_col else F.col(f"others.`{c}`") for c in docs.columns))


def removal_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per text, how much was removed and a SHA-256 of the rest."""
    cut = remove_repeated_bytes(docs, id_col, text_col)
    return cut.select(F.col("id").alias(id_col), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
