"""Remove word passages that occur more than once in a corpus.

A word goes if any window of `window` consecutive words that covers it also
starts elsewhere. Consecutive windows that share a minimiser (their smallest
hashed gram of `gram` words) form a super-k-mer. `repeats` settles the
super-k-mers that occur once or are copied whole by counting them. The rest
travel to their minimiser's bucket as one packed string each, and sorting the
windows of a bucket counts them exactly. A frequent minimiser has several
buckets, whose distinct windows are then counted together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ossmill.config import new_run_dir
from ossmill.llm import repeats
from ossmill.llm.arrays import RangeHash, ragged, text_bytes, text_slices, words_of

WINDOW = 35
GRAM = 8
#: Super-k-mers per bucket of one minimiser.
BUCKET = 20_000


def _find_runs(window: int, gram: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, _, _, offsets = words_of(*text_bytes(batch.column("text")))
            yield repeats.run_rows(batch, repeats.window_runs(lambda a, b: words[a:b], offsets, window, gram))

    return find


PACKED_SCHEMA = f"gram long, same_gram long, {repeats.SPAN_SCHEMA}, packed binary"


def _pack(window: int):
    """Super-k-mers as bytes from their first word to their last."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, text_offsets = text_bytes(batch.column("text"))
            _, starts, ends, offsets = words_of(data, text_offsets)
            row, start, n = repeats.span_arrays(batch.column("spans"))
            first = offsets[row] + start
            a, b, raw = starts[first], ends[first + n + window - 2], data.tobytes()
            spans = batch.column("spans").flatten()
            yield pa.RecordBatch.from_arrays(
                [spans.field("gram"), spans.field("same_gram"), *repeats.key_arrays(batch, row),
                 pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32)), pa.array([raw[i:j] for i, j in zip(a.tolist(), b.tolist())], pa.binary())],
                names=["gram", "same_gram", *repeats.KEY, "start", "n", "packed"])

    return pack


def _count_windows(window: int):
    """Compare the windows of whole buckets; rows come sorted by bucket."""
    def compared(rows: pa.Table) -> pa.RecordBatch:
        column = {c: rows.column(c).to_numpy() for c in ("gram", *repeats.KEY, "start", "n", "buckets")}
        words, _, _, offsets = words_of(*text_bytes(rows.column("packed").combine_chunks()))
        n = column["n"]
        of = np.repeat(np.arange(len(n)), n)
        hashes = np.concatenate([
            RangeHash(words[offsets[k]:offsets[min(k + 5000, len(n))]]).windows(window)[ragged(offsets[k:k + 5000][:len(n) - k] - offsets[k], n[k:k + 5000])]
            for k in range(0, len(n), 5000)])
        found = repeats.compare_windows(*(column[k][of] for k in repeats.KEY), ragged(column["start"], n),
                                        column["gram"][of], hashes.view(np.int64))
        split = set(column["gram"][column["buckets"] > 1].tolist())
        lead, many = found.column("lead"), np.asarray(found.column("many"))
        settled = np.asarray(lead.is_null())
        open_ = np.isin(np.asarray(lead.fill_null(0)), list(split)) & ~settled if split else np.zeros(len(many), dtype=bool)
        return found.filter(pa.array(settled | many | open_))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            if size >= BUCKET * 2:
                bucket = np.stack([np.asarray(batch.column(c)) for c in ("gram", "bucket")])
                edge = np.flatnonzero((bucket[:, 1:] != bucket[:, :-1]).any(axis=0))
                if len(edge):
                    yield compared(pa.Table.from_batches([*held, batch.slice(0, int(edge[0]) + 1)]))
                    batch, held, size = batch.slice(int(edge[0]) + 1), [], 0
            held.append(batch)
            size += len(batch)
        if size:
            yield compared(pa.Table.from_batches(held))

    return count


def repeated_spans(docs: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """k1, k2, part, start, n: runs of n windows that also start elsewhere, in words. `docs` is `repeats.keyed`."""
    spark = docs.sparkSession
    texts = docs.select(*repeats.KEY, "text")
    settled, undecided = repeats.sort_out(texts.mapInArrow(_find_runs(window, gram), repeats.RUN_SCHEMA))
    spans = undecided.groupBy(*repeats.KEY).agg(F.collect_list(F.struct("start", "n", "gram", "same_gram")).alias("spans"))
    packed = spans.join(texts, repeats.KEY).mapInArrow(_pack(window), PACKED_SCHEMA)
    buckets = F.ceil(F.col("same_gram") / BUCKET)
    dealt = packed.withColumn("buckets", buckets).withColumn("bucket", F.pmod(F.xxhash64("k1", "k2", "start"), buckets)).drop("same_gram")
    folder = new_run_dir(spark, "windows")
    dealt.repartition("gram", "bucket").sortWithinPartitions("gram", "bucket").mapInArrow(
        _count_windows(window), repeats.WINDOW_SCHEMA).write.parquet(folder)
    windows = spark.read.schema(repeats.WINDOW_SCHEMA).parquet(folder)
    certain = windows.where("lead is null or many").select(*repeats.KEY, "start", "n")
    # Windows of minimisers with several buckets: a row here stands for one bucket at most.
    across = windows.where("lead is not null")
    common = across.groupBy("lead", "rest").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    return settled.unionByName(certain).unionByName(
        across.join(common, ["lead", "rest"]).select(*repeats.KEY, "start", "n"))


def _cut(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, text_offsets = text_bytes(batch.column("text"))
            _, starts, ends, offsets = words_of(data, text_offsets)
            row, start, n = repeats.span_arrays(batch.column("spans"))
            first = offsets[row] + start
            gone = repeats.covered(len(starts), first, first + n + window - 1)
            total = np.concatenate([[0], np.cumsum(gone)])
            # Kept words with one space after each, so that a text's last space can be left out.
            a, length = starts[~gone], (ends - starts)[~gone] + 1
            room = np.append(data, np.uint8(32))
            text = room[ragged(a, length)]
            text[np.cumsum(length) - 1] = 32
            bounds = np.concatenate([[0], np.cumsum(length)])[offsets - total[offsets]]
            raw = text.tobytes()
            kept = [raw[i:max(i, j - 1)] for i, j in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(offsets)), pa.array(np.diff(total[offsets])), pa.array(kept, pa.binary())],
                names=["id", "n_words", "n_removed", "kept"])

    return cut


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, gram: int = GRAM
) -> DataFrame:
    """Per row of `docs`: id, n_words, n_removed and kept (binary UTF-8: the kept words, one space between).

    Null, empty and blank texts have no words; texts shorter than the window lose none. A row that
    occurs twice is two texts, so each is removed as a copy of the other. Ids may be null or
    repeated. Other columns are not read. An empty table gives no rows.
    """
    rows = repeats.keyed(docs, id_col, text_col)
    spans = repeats.by_text(repeated_spans(rows, window, gram))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.join(spans, repeats.KEY, "left").select("id", "text", "spans").mapInArrow(
        _cut(window), f"id {id_type}, n_words long, n_removed long, kept binary")


def removal_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per text, how many words were removed and a SHA-256 of the rest."""
    cut = remove_repeated_passages(docs, id_col, text_col)
    return cut.select(F.col("id").alias(id_col), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
