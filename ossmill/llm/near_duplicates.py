"""Group near-duplicate documents by their word shingles.

Documents are linked if their sets of 5-word shingles have a Jaccard
similarity of at least 0.85. Sets are sketched by fast similarity sketching:
in each round every shingle lands in a hashed bin, a bin keeps the least value
of the first round that reaches it, and after as many rounds as there are bins
each further round fills one bin from all shingles, so no bin stays empty.
Bands of the sketch propose pairs, and full sets confirm them.

Each set first meets one other, of the sets in its buckets the one that shares
buckets with most, as the original of a group of copies does. Linked sets join
components. Buckets that still hold several components are then compared in
blocks: a task gets two blocks of a bucket, each set once, and counts what all
of their sets have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from ossmill.config import new_run_dir
from ossmill.llm.arrays import RangeHash, lower_ascii, mix, ragged, text_bytes, text_slices, words_of
from ossmill.llm.repeats import keyed, row_key
from ossmill.operators.graph import component_labels

WORDS = 5
#: Least similarity, in hundredths.
SIMILAR = 85
#: A pair of similarity 0.85 shares no band of 5 coordinates with a chance of 7 in 10**9, one of 0.8 with 3 in 10**6.
BANDS = 32
BAND_ROWS = 5
#: Texts that are sketched together; their number and a shingle's hash share 64 bits.
TOGETHER_BITS = 10
#: Bytes of text that are sketched together; the arrays of their shingles take up to 100 times as much.
TOGETHER_BYTES = 1 << 20


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int = WORDS) -> np.ndarray:
    """The distinct shingles of at most 1024 texts, sorted: text number in the upper bits, hash below."""
    hashes, _, _, at = words_of(lower_ascii(data), offsets)
    lengths = np.diff(at)
    whole = RangeHash(hashes)
    long_ = lengths >= words
    starts = ragged(at[:-1][long_], lengths[long_] - words + 1)
    text = np.repeat(np.flatnonzero(long_), lengths[long_] - words + 1)
    short = np.flatnonzero((lengths > 0) & ~long_)
    found = np.concatenate([whole.ranges(starts, starts + words), whole.ranges(at[short], at[short + 1])])
    text = np.concatenate([text, short]).astype(np.uint64)
    return np.unique((text << np.uint64(64 - TOGETHER_BITS)) | (found >> np.uint64(TOGETHER_BITS)))


def sketches(shingles: np.ndarray, texts: int, bins: int) -> np.ndarray:
    """Fast similarity sketches, one row per text; rows of texts without shingles mean nothing."""
    empty = np.uint64(2**64 - 1)
    sketch = np.full(texts * bins, empty)
    text = (shingles >> np.uint64(64 - TOGETHER_BITS)).astype(np.int64)
    value = mix(shingles << np.uint64(TOGETHER_BITS))
    for turn in range(2 * bins):
        drawn = mix(value + np.uint64(0x9E3779B97F4A7C15 * (turn + 1) % 2**64))
        if turn < bins:
            at = ((drawn >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
        else:
            at = turn - bins
        np.minimum.at(sketch, text * bins + at, np.uint64(turn << 54) | (mix(drawn) >> np.uint64(10)))
        full = (sketch.reshape(texts, bins) != empty).all(axis=1)
        going = ~full[text]
        if not going.any():
            break
        text, value = text[going], value[going]
    return sketch.reshape(texts, bins)


def _describe(bands: int, rows: int):
    """Per text: the size and a 128-bit name of its shingle set, and the set's band hashes."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, rows=1 << TOGETHER_BITS, size=TOGETHER_BYTES):
            data, offsets = text_bytes(batch.column("text"))
            shingles, n = shingle_sets(data, offsets), len(batch)
            text = (shingles >> np.uint64(64 - TOGETHER_BITS)).astype(np.int64)
            sizes = np.bincount(text, minlength=n)
            ends = np.concatenate([[0], np.cumsum(sizes)])
            own = shingles << np.uint64(TOGETHER_BITS)
            names = np.stack([np.diff(np.concatenate([[np.uint64(0)], np.cumsum(mix(own + np.uint64(salt)))])[ends]) for salt in (1, 2)], axis=1)
            raw = np.ascontiguousarray(names).tobytes()
            coordinates = sketches(shingles, n, bands * rows).reshape(n, bands, rows)
            band = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (n, 1))
            for k in range(rows):
                band = mix(band * np.uint64(31) + coordinates[:, :, k])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("k1"), batch.column("k2"), pa.array(sizes),
                 pa.array([raw[16 * k:16 * k + 16] if sizes[k] else None for k in range(n)], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * bands), pa.array(band.ravel().view(np.int64)))],
                names=["id", "k1", "k2", "n_shingles", "set_id", "bands"])

    return describe


def _confirm(similar: int):
    """Keep the pairs whose full shingle sets are similar enough."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text_u", rows=1 << TOGETHER_BITS, size=TOGETHER_BYTES):
            left, right = (shingle_sets(*text_bytes(batch.column(c))) for c in ("text_u", "text_v"))
            both = np.sort(np.concatenate([left, right]))
            pair = lambda x: np.bincount((x >> np.uint64(64 - TOGETHER_BITS)).astype(np.int64), minlength=len(batch))
            shared = pair(both[:-1][both[1:] == both[:-1]])
            yield batch.select(["u", "v"]).filter(pa.array(100 * shared >= similar * (pair(both) - shared)))

    return confirm


#: Sets of a bucket in one block. A task compares two blocks at a time.
BLOCK_SETS = 400


def linked_within(shingles: np.ndarray, text: np.ndarray, texts: int, similar: int) -> np.ndarray:
    """For each text the least one that it is linked with, directly or not. `text` has the text of every shingle."""
    _, column, times = np.unique(shingles, return_inverse=True, return_counts=True)
    common = times[column] > 1
    rows, columns = text[common], np.cumsum(times > 1)[column[common]] - 1
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    shared = np.zeros((texts, texts), dtype=np.float32)
    for at in range(0, int(columns[-1]) + 1 if len(columns) else 0, 4096):
        a, b = np.searchsorted(columns, [at, at + 4096])
        has = np.zeros((texts, 4096), dtype=np.float32)
        has[rows[a:b], columns[a:b] - at] = 1
        shared += has @ has.T
    sizes = np.bincount(text, minlength=texts)
    linked = 100 * shared >= similar * (sizes[:, None] + sizes[None, :] - shared)
    label = np.arange(texts)
    while True:
        least = np.where(linked, label[None, :], texts).min(axis=1)
        least = np.minimum(label, least)
        if (least == label).all():
            return label
        label = least[least]


def _compare_blocks(similar: int):
    def compare(group: pa.Table) -> pa.Table:
        texts = group.column("text").combine_chunks()
        keys, text = [], []
        for at in range(0, len(texts), 1 << TOGETHER_BITS):
            found = shingle_sets(*text_bytes(texts.slice(at, 1 << TOGETHER_BITS)))
            keys.append(found << np.uint64(TOGETHER_BITS))
            text.append((found >> np.uint64(64 - TOGETHER_BITS)).astype(np.int64) + at)
        label = linked_within(np.concatenate(keys), np.concatenate(text), len(texts), similar)
        linked = np.flatnonzero(label != np.arange(len(label)))
        sets = group.column("set_id")
        return pa.table({"u": sets.take(pa.array(linked)), "v": sets.take(pa.array(label[linked]))})

    return compare


def linked_sets(sets: DataFrame, docs: DataFrame, similar: int, folder: str) -> DataFrame:
    """set_id and component of the shingle sets that are linked with another one.

    `sets` has set_id, n_shingles, k1 and k2 of one text, and bands; `docs` is `keyed`.
    """
    spark = sets.sparkSession
    each = sets.select("set_id", "n_shingles", F.explode("bands").alias("band"))
    sizes = each.groupBy("band").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    each.join(sizes, "band").write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    wanted = members.groupBy("set_id").agg((-F.sum("members")).alias("met")).join(sets.select("set_id", "k1", "k2"), "set_id")
    wanted.join(docs.select("k1", "k2", "text"), ["k1", "k2"]).select("set_id", "met", "text").write.parquet(f"{folder}/texts")
    met = spark.read.parquet(f"{folder}/texts")
    texts = met.select("set_id", "text").dropDuplicates(["set_id"])

    ordered = members.join(met.select("set_id", "met").distinct(), "set_id").select(
        "band", "set_id", "n_shingles", F.struct("met", "set_id", "n_shingles").alias("order"))
    firsts = ordered.groupBy("band").agg(F.min("order").alias("pivot"))
    pairs = ordered.join(firsts, "band").groupBy("set_id", "n_shingles").agg(F.min("pivot").alias("pivot"))
    close = 100 * F.least("n_shingles", "pivot.n_shingles") >= similar * F.greatest("n_shingles", "pivot.n_shingles")
    pairs = pairs.where((F.col("set_id") != F.col("pivot.set_id")) & close).select(F.col("set_id").alias("u"), F.col("pivot.set_id").alias("v"))
    with_texts = pairs.join(texts.toDF("u", "text_u"), "u").join(texts.toDF("v", "text_v"), "v")
    with_texts.select("u", "v", "text_u", "text_v").mapInArrow(_confirm(similar), "u binary, v binary").write.parquet(f"{folder}/links/turn=0")
    links = spark.read.schema("u binary, v binary").parquet(f"{folder}/links/turn=0")
    component_labels(links).write.parquet(f"{folder}/components")
    components = spark.read.parquet(f"{folder}/components").toDF("set_id", "component")

    rest = members.join(components, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    mixed = rest.groupBy("band").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a != b").select("band")
    blocks = F.ceil(F.col("members") / BLOCK_SETS)
    own = F.pmod(F.xxhash64("set_id"), blocks)
    dealt = rest.join(mixed, "band").select("band", "set_id", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    dealt = dealt.select("band", "set_id", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
    dealt.join(texts, "set_id").groupBy("band", "a", "b").applyInArrow(_compare_blocks(similar), "u binary, v binary").distinct().write.parquet(f"{folder}/links/turn=1")
    links = spark.read.schema("u binary, v binary").parquet(f"{folder}/links/turn=0", f"{folder}/links/turn=1")
    return component_labels(links).toDF("set_id", "component")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similar: int = SIMILAR) -> DataFrame:
    """Per row of `docs`: id, n_shingles, component_id (least id it is linked with, directly or not), kept,
    and k1, k2 and first: the row's key as in `repeats.keyed`, and whether it is the one its group is named after.

    Words are divided by ASCII white space, A-Z in lower case. A text of fewer than five words is one
    shingle; one without words, or null, has none and is linked with nothing. `kept` marks the rows whose
    id is their component_id, so repeated rows stay or go together. A row without an id is kept only if
    no linked row has one. Other columns are not read. An empty table gives no rows.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "near-duplicates")
    rows = keyed(docs, id_col, text_col)
    schema = StructType([rows.schema["id"], StructField("k1", LongType()), StructField("k2", IntegerType()),
                         StructField("n_shingles", LongType()), StructField("set_id", BinaryType()), StructField("bands", ArrayType(LongType()))])
    rows.mapInArrow(_describe(BANDS, BAND_ROWS), schema).write.parquet(f"{folder}/described")
    described = spark.read.parquet(f"{folder}/described")
    sets = described.where("set_id is not null").groupBy("set_id").agg(
        F.min(F.struct(F.col("id").isNull().alias("nameless"), "id", "k1", "k2")).alias("least"), F.min(F.struct("k1", "k2", "n_shingles", "bands")).alias("one")).select("set_id", "least", "one.*")
    sets.write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    components = linked_sets(sets, rows, similar, folder)
    grouped = sets.select("set_id", "least").join(components, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    least = grouped.groupBy("component").agg(F.min("least").alias("named"))
    named = grouped.join(least, "component").select("set_id", "named")
    own = F.struct(F.col("id").isNull().alias("nameless"), "id", "k1", "k2")
    return described.join(named, "set_id", "left").withColumn("named", F.coalesce("named", own)).select(
        F.col("id").alias(id_col), "n_shingles", F.col("named.id").alias("component_id"), F.col("id").eqNullSafe(F.col("named.id")).alias("kept"),
        "k1", "k2", ((F.col("k1") == F.col("named.k1")) & (F.col("k2") == F.col("named.k2"))).alias("first"))


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similar: int = SIMILAR) -> DataFrame:
    """`docs` with one row of each group of near duplicates, the one with the least id. Repeated rows go too."""
    groups = near_duplicate_groups(docs, id_col, text_col, similar).where("first").select("k1", "k2")
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *row_key(id_col, text_col))
    return packed.join(groups, ["k1", "k2"], "left_semi").dropDuplicates(["k1", "k2"]).select("row.*")
