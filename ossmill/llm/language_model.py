"""Score texts with a context-tree weighted byte model learned from the corpus.

Texts are scored as their words in lower case (A-Z), one space between, and an
end mark. Each byte is eight binary choices. For each choice, every context of
zero to six preceding bytes has a Krichevsky-Trofimov estimate from the counts
of the whole training corpus, and context-tree weighting mixes the estimates of
all depths.

The tree is a table that grows with the corpus. Its rows are zones: all contexts
that share their nearest three bytes, packed into one row. A zone holds the deeper
part of the tree below it, so each is weighed by itself; what lies above is small.
Texts are taken in chunks: a chunk's distinct contexts travel by zone, meet the
zone's probabilities there, and come back to the chunk's texts with them. Contexts
that only texts outside the training corpus have count zero.

Beside it stands a word unigram model with add-one smoothing. The most frequent
words, a bounded number, are looked up where the texts are read; all others
are joined with the full table of counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, LongType, StructField, StructType

from ossmill.config import new_run_dir
from ossmill.llm.arrays import lower_ascii, mix, ragged, text_bytes, text_slices, words_of

#: Bytes of context. With the byte that follows they make a key of 56 bits.
DEPTH = 6
#: Contexts of up to so many bytes are weighed in one place: at most 65,536, whatever the corpus.
TOP = 2
END = 10
#: Stands for the end mark among word hashes.
END_WORD = 0
#: Words looked up without a join, at 16 bytes each.
FREQUENT_WORDS = 1_000_000
#: Bytes of text whose distinct contexts are looked up together.
CHUNK_BYTES = 64 << 20
#: Bits of a key below its zone: the further bytes of the context, and the byte that follows.
ZONE_BITS = 8 * (DEPTH - TOP)
#: Contexts weighed at a time, unless one zone has more.
SLICE_CONTEXTS = 500_000
#: Packed contexts of all chunks in one task, on average.
TASK_CONTEXTS = 4_000_000
#: Stands for the whole tree where a row has the number of its chunk.
TREE = -1
#: One row per zone (key) and chunk.
ZONES = "key long, chunk long, tails binary, counts binary"


def word_stream(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(bytes of all texts as words with one space between and an end mark, each text's start in them, word hashes, word offsets)."""
    data = lower_ascii(data)
    hashes, starts, ends, at = words_of(data, offsets)
    lengths = ends - starts
    blank = np.flatnonzero(np.diff(at) == 0)
    starts, lengths = np.insert(starts, at[blank], 0), np.insert(lengths, at[blank], 0)
    counts = np.maximum(1, np.diff(at))
    stream = np.append(data, np.uint8(32))[ragged(starts, lengths + 1)]
    close = np.cumsum(lengths + 1)
    stream[close - 1] = 32
    last = np.cumsum(counts) - 1
    stream[close[last] - 1] = END
    return stream, np.concatenate([[0], close[last][:-1]]) if len(last) else last, hashes, at


def context_keys(stream: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For every byte, the bytes before it (the nearest in the upper bits) and itself. End marks stand before a text."""
    keys = stream.astype(np.int64)
    for back in range(1, DEPTH + 1):
        before = np.concatenate([np.full(min(back, len(stream)), END, dtype=np.uint8), stream[:-back]])
        for k in range(back):  # what precedes the text before is not part of this one
            own = starts + k
            before[own[own < len(stream)]] = END
        keys |= before.astype(np.int64) << (8 * (DEPTH + 1 - back))
    return keys


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the rows, and name each chunk after its first row."""
    row = chunk = TaskContext.get().partitionId() << 33
    held = 0
    for batch in text_slices(batches):
        size = batch.column("text").nbytes
        if held and held + size > CHUNK_BYTES:
            chunk, held = row, 0
        held += size
        yield pa.RecordBatch.from_arrays([pa.array(row + np.arange(len(batch))), pa.array(np.full(len(batch), chunk)), *batch.columns],
                                         names=["row", "chunk", *batch.schema.names])
        row += len(batch)


def _changes(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    return np.concatenate([np.ones(min(1, len(values)), dtype=bool), values[1:] != values[:-1]])


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of each one's counts."""
    order = np.argsort(keys)
    keys = keys[order]
    new = np.flatnonzero(_changes(keys))
    return keys[new], np.add.reduceat(counts[order], new)


def pack(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """One binary value per range of numbers: their first bytes, then their second bytes, and so on, which compress well."""
    width, sizes = values.itemsize, np.diff(np.append(starts, len(values)))
    place = np.arange(len(values)) + np.repeat(starts * (width - 1), sizes)
    step, raw, packed = np.repeat(sizes, sizes), values.view(np.uint8).reshape(-1, width), np.empty(len(values) * width, np.uint8)
    for k in range(width):
        packed[place] = raw[:, k]
        place += step
    offsets = np.append(starts, len(values)) * width
    return pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(packed)]).cast(pa.binary())


def unpack(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in all values of a packed column, and how many each value has."""
    data, offsets = text_bytes(column)
    width = np.dtype(kind).itemsize
    starts, sizes = offsets[:-1] // width, np.diff(offsets) // width
    place = np.arange(len(data) // width) + np.repeat(starts * (width - 1), sizes)
    step, raw = np.repeat(sizes, sizes), np.empty((len(place), width), np.uint8)
    for k in range(width):
        raw[:, k] = data[place]
        place += step
    return raw.reshape(-1).view(kind), sizes


def zone_rows(keys: np.ndarray, counts: np.ndarray, chunk: int) -> pa.RecordBatch:
    """Contexts in order, one row per zone."""
    zones = keys >> ZONE_BITS
    first = np.flatnonzero(_changes(zones))
    return pa.RecordBatch.from_arrays([pa.array(zones[first]), pa.array(np.full(len(first), chunk)), pack(keys.astype(np.uint32), first), pack(counts, first)],
                                      names=["key", "chunk", "tails", "counts"])


def contexts_of(zones: pa.RecordBatch) -> np.ndarray:
    """The contexts of all rows."""
    tails, sizes = unpack(zones.column("tails"), np.uint32)
    return np.repeat(zones.column("key").to_numpy(), sizes) << ZONE_BITS | tails


def whole_zones(keys: np.ndarray) -> Iterator[slice]:
    """Contexts in order, in slices that part no zone."""
    at = 0
    while at < len(keys):
        to = len(keys)
        if at + SLICE_CONTEXTS < to:
            zone = keys[at + SLICE_CONTEXTS] >> ZONE_BITS
            start, end = np.searchsorted(keys, [zone << ZONE_BITS, (zone + 1) << ZONE_BITS])
            to = int(start if start > at else end)
        yield slice(at, to)
        at = to


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts in the training texts: of words (kind 0), and of the contexts of each chunk's texts (kind 1)."""
    words: list[np.ndarray] = []
    tree: list[tuple[np.ndarray, np.ndarray]] = []
    current = 0

    def rows(kind: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        if kind:
            zones = zone_rows(keys, counts, current)
            n = pa.nulls(len(zones), pa.int64())
        else:
            none = pa.nulls(len(keys), pa.binary())
            zones = pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), pa.array(np.full(len(keys), current)), none, none], names=["key", "chunk", "tails", "counts"])
            n = pa.array(counts.astype(np.int64))
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(zones), kind, np.int32)), n, *zones.columns], names=["kind", "n", *zones.schema.names])

    for batch in text_slices(batches):
        chunks = batch.column("chunk").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(chunks)) + 1), len(batch)]
        for at, to in zip(cuts[:-1], cuts[1:]):
            if tree and chunks[at] != current:
                yield rows(1, *_summed(*map(np.concatenate, zip(*tree))))
                tree = []
            current = int(chunks[at])
            part = batch.slice(at, to - at)
            stream, starts, hashes, offsets = word_stream(*text_bytes(part.column("text")))
            trained = ~np.asarray(part.column("held_out"))
            keys = context_keys(stream, starts) << 1 | np.repeat(trained, np.diff(np.append(starts, len(stream))))
            keys.sort()
            new = np.flatnonzero(_changes(keys))
            tree.append((keys[new] >> 1, np.diff(np.append(new, len(keys))) * (keys[new] & 1)))
            if sum(len(k) for k, _ in tree[1:]) > max(4_000_000, len(tree[0][0])):
                tree = [_summed(*map(np.concatenate, zip(*tree)))]
            words += [hashes[np.repeat(trained, np.diff(offsets))], np.full(trained.sum(), END_WORD, dtype=np.uint64)]
            if sum(map(len, words)) > 4_000_000:
                yield rows(0, *np.unique(np.concatenate(words), return_counts=True))
                words = []
    if words:
        yield rows(0, *np.unique(np.concatenate(words), return_counts=True))
    if tree:
        yield rows(1, *_summed(*map(np.concatenate, zip(*tree))))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, six steps up where it is exact to 1e-11."""
    shift = np.ones_like(x)
    for k in range(6):
        shift *= x + k
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - np.log(shift)


def _estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability of the choices of a context by its own counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - math.log(math.pi)


def climb(nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray, steps: int):
    """Weigh `steps` shorter depths of the tree above sorted nodes, whose lowest byte is the furthest of the context.

    Returns the nodes reached, their zeros, ones and log probability, and for each node given the (fixed, passed)
    parts of its mixture: the chance of a one is fixed + passed * the chance that the node itself gives.
    """
    above = np.arange(len(nodes))
    fixed, passed = np.zeros(len(nodes)), np.ones(len(nodes))
    for _ in range(steps):
        nodes = nodes >> 8
        new = _changes(nodes)
        above, first = (np.cumsum(new) - 1)[above], np.flatnonzero(new)
        nodes, zeros, ones, below = nodes[first], np.add.reduceat(zeros, first), np.add.reduceat(ones, first), np.add.reduceat(below, first)
        own = _estimate(zeros, ones)
        below = np.logaddexp(own, below) - math.log(2)
        share = np.exp(own - math.log(2) - below)
        fixed = (share * (ones + 0.5) / (zeros + ones + 1))[above] + (1 - share)[above] * fixed
        passed *= (1 - share)[above]
    return nodes, zeros, ones, below, fixed, passed


def _choices(keys: np.ndarray, counts: np.ndarray):
    """For each of a byte's eight choices: its bit, the place of each key's node, and the deepest nodes with zeros and ones.

    A node is the choice's number from 1 to 255 and, below it, the context.
    """
    for level in range(8):
        byte = keys & 255
        node = ((1 << level) + (byte >> (8 - level))) << (8 * DEPTH) | keys >> 8
        bit = byte >> (7 - level) & 1
        order = np.argsort(node)
        ordered = node[order]
        new = _changes(ordered)
        first, place = np.flatnonzero(new), np.empty(len(keys), dtype=np.int64)
        place[order] = np.cumsum(new) - 1
        zeros, ones = (np.add.reduceat((counts * (bit == k))[order], first).astype(np.float64) for k in (0, 1))
        yield bit, place, ordered[first], zeros, ones


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counts of all chunks. Rows come in the order of their zones."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        held.append((contexts_of(batch), unpack(batch.column("counts"), np.int64)[0]))
        if sum(len(k) for k, _ in held[1:]) > max(SLICE_CONTEXTS, len(held[0][0])):
            keys, counts = _summed(*map(np.concatenate, zip(*held)))
            done = np.searchsorted(keys, keys[-1] >> ZONE_BITS << ZONE_BITS)  # the last zone may go on
            if done:
                yield zone_rows(keys[:done], counts[:done], TREE)
            held = [(keys[done:], counts[done:])]
    if held:
        yield zone_rows(*_summed(*map(np.concatenate, zip(*held))), TREE)


def _weigh_deep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums for the nodes of depth TOP over the weighed nodes one deeper."""
    for batch in batches:
        all_keys, all_counts = contexts_of(batch), unpack(batch.column("counts"), np.int64)[0]
        for part in whole_zones(all_keys):
            for _, _, nodes, zeros, ones in _choices(all_keys[part], all_counts[part]):
                nodes, zeros, ones, below, _, _ = climb(nodes, zeros, ones, _estimate(zeros, ones), DEPTH - TOP - 1)
                new = np.flatnonzero(_changes(nodes >> 8))
                yield pa.RecordBatch.from_arrays([pa.array(nodes[new] >> 8), *(pa.array(np.add.reduceat(x, new)) for x in (zeros, ones, below))],
                                                 names=["node", "zeros", "ones", "below"])


def weigh_top(nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nodes of depth TOP in order, and the fixed and passed parts of the mixture from there up."""
    order = np.argsort(nodes)
    nodes = nodes[order]
    # One more byte below makes the nodes themselves the first depth that is climbed to.
    return nodes, *climb(nodes << 8, zeros[order], ones[order], below[order], TOP + 1)[4:]


def _chances(sent):
    """Give each chunk's contexts the log10 probability of the byte in its context. A zone of the tree comes before the chunks' rows of it."""
    def weighed(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        tops, top_fixed, top_passed = sent.value
        scores = np.zeros(len(keys))
        for bit, place, nodes, zeros, ones in _choices(keys, counts):
            fixed, passed = climb(nodes, zeros, ones, _estimate(zeros, ones), DEPTH - TOP - 1)[4:]
            top = np.searchsorted(tops, nodes >> ZONE_BITS)
            one = top_fixed[top] + top_passed[top] * (fixed + passed * (ones + 0.5) / (zeros + ones + 1))
            one = np.clip(one, 1e-12, 1 - 1e-12)[place]
            scores += np.log10(np.where(bit == 1, one, 1 - one))
        return scores.astype(np.float32)

    def chances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, values = np.zeros(0, np.int64), np.zeros(0, np.float32)
        for batch in batches:
            of_tree = batch.column("chunk").to_numpy() == TREE
            tree, asked = batch.filter(pa.array(of_tree)), batch.filter(pa.array(~of_tree))
            if len(tree):
                keys, counts = contexts_of(tree), unpack(tree.column("counts"), np.int64)[0]
                last = np.searchsorted(known, known[-1] >> ZONE_BITS << ZONE_BITS) if len(known) else 0  # its chunks may go on
                known = np.concatenate([known[last:], keys])
                values = np.concatenate([values[last:], *(weighed(keys[part], counts[part]) for part in whole_zones(keys))])
            if len(asked):
                keys, sizes = contexts_of(asked), unpack(asked.column("tails"), np.uint32)[1]
                found = values[np.searchsorted(known, keys)]
                yield pa.RecordBatch.from_arrays([asked.column("key"), asked.column("chunk"), asked.column("tails"), pack(found, np.cumsum(sizes) - sizes)],
                                                 names=["key", "chunk", "tails", "chances"])

    return chances


class Lookup:
    """Values by key, in hash tables: keys whose place is taken go to the next one."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.tables = []
        while len(keys):
            bits = max(4, int(len(keys)).bit_length() + 1)
            place = self._place(keys, len(self.tables), bits)
            own, held = np.full(1 << bits, -1), np.zeros(1 << bits, dtype=values.dtype)
            own[place] = keys
            here = own[place] == keys
            held[place[here]] = values[here]
            self.tables.append((bits, own, held))
            keys, values = keys[~here], values[~here]

    @staticmethod
    def _place(keys: np.ndarray, turn: int, bits: int) -> np.ndarray:
        return (mix(keys.view(np.uint64) + np.uint64(turn << 56)) >> np.uint64(64 - bits)).astype(np.int64)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        """Values of keys that are all known."""
        found, left = np.zeros(len(keys)), np.arange(len(keys))
        for turn, (bits, own, held) in enumerate(self.tables):
            place = self._place(keys, turn, bits)
            here = own[place] == keys
            found[left[here]] = held[place[here]]
            left, keys = left[~here], keys[~here]
        return found


def _score(sent):
    def score(texts: pa.Table, contexts: pa.Table) -> pa.Table:
        frequent, counts, total = sent.value
        found = [(contexts_of(zones), unpack(zones.column("chances"), np.float32)[0]) for zones in contexts.to_batches()]
        chances = Lookup(*map(np.concatenate, zip(*found)))
        scored = []
        for batch in text_slices(texts.to_batches(), size=1 << 20):
            stream, starts, words, offsets = word_stream(*text_bytes(batch.column("text")))
            scores = np.add.reduceat(chances[context_keys(stream, starts)], starts)
            distinct, which = np.unique(words, return_inverse=True)
            place = np.minimum(np.searchsorted(frequent, distinct.view(np.int64)), len(frequent) - 1)
            common = frequent[place] == distinct.view(np.int64)
            n = np.where(common, counts[place], 0)
            sums = np.concatenate([[0.0], np.cumsum(np.log10(n + 1.0)[which])])
            known = np.concatenate([[0], np.cumsum(common[which])])
            rest = ~common[which]
            left = np.concatenate([[0], np.cumsum(rest)])[offsets].astype(np.int32)
            end = counts[np.searchsorted(frequent, END_WORD)] if total else 0
            n_tokens = np.diff(offsets) + 1
            scored.append(pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("id"), batch.column("held_out"), pa.array(n_tokens),
                 pa.array(np.diff(known[offsets]) + int(end > 0)), pa.array(np.diff(sums[offsets]) + math.log10(end + 1)), pa.array(scores),
                 pa.ListArray.from_arrays(pa.array(left), pa.array(words[rest].view(np.int64)))],
                names=["row", "id", "held_out", "n_tokens", "n_known", "log_counts", "score", "rare"]))
        return pa.Table.from_batches(scored)

    return score


def context_chances(contexts: DataFrame, folder: str) -> DataFrame:
    """The rows of `contexts` (see ZONES) with `chances`: the log10 probability of each byte in its context."""
    spark = contexts.sparkSession
    size = contexts.agg(F.coalesce(F.sum(F.octet_length("tails")), F.lit(0))).first()[0] // 4
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(size / TASK_CONTEXTS))
    contexts.repartition(tasks, "key").sortWithinPartitions("key").mapInArrow(_merge, ZONES).write.option("compression", "zstd").parquet(f"{folder}/tree")
    tree = spark.read.schema(ZONES).parquet(f"{folder}/tree")
    deep = tree.mapInArrow(_weigh_deep, "node long, zeros double, ones double, below double")
    top = deep.groupBy("node").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "below"))).toArrow()
    sent = spark.sparkContext.broadcast(weigh_top(*(top.column(c).to_numpy() for c in ("node", "zeros", "ones", "below"))))
    asked = contexts.withColumn("counts", F.lit(None).cast("binary"))
    met = tree.unionByName(asked).repartition(tasks, "key").sortWithinPartitions("key", "chunk")
    return met.mapInArrow(_chances(sent), "key long, chunk long, tails binary, chances binary")


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of `docs`: id, held_out, n_tokens, n_known, train_tokens, base_score and score (log10 probabilities).

    Both models learn from the rows that are not held out: those whose id's checksum modulo 7 is not 2, and
    those without an id. Tokens are words and an end mark, so a null or blank text has one token. Repeated
    rows count and are scored one by one. Other columns are not read. An empty table gives no rows.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "language-model")
    held_out = F.coalesce(F.crc32(F.col(f"`{id_col}`").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"), held_out.alias("held_out"))
    numbered = StructType([StructField("row", LongType()), StructField("chunk", LongType()), *rows.schema])
    rows.mapInArrow(_number, numbered).write.option("compression", "zstd").parquet(f"{folder}/texts")
    texts = spark.read.schema(numbered).parquet(f"{folder}/texts")
    texts.select("chunk", "text", "held_out").mapInArrow(_count, f"kind int, n long, {ZONES}").write.partitionBy("kind").option("compression", "zstd").parquet(f"{folder}/counts")
    counts = spark.read.schema(f"n long, {ZONES}, kind int").parquet(f"{folder}/counts")
    counts.where("kind = 0").groupBy("key").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/words")
    words = spark.read.schema("key long, n long").parquet(f"{folder}/words")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()

    # How often each count occurs tells from which count on the words fit into the bound.
    least, room = 1, FREQUENT_WORDS
    sizes = words.groupBy(F.least("n", F.lit(1_000_000)).alias("n")).count().orderBy(F.desc("n")).collect()
    for size in sizes:
        room -= size["count"]
        if room < 0:
            least = size["n"] + 1
            break
    frequent = words.where((F.col("n") >= least) | (F.col("key") == END_WORD)).toArrow()
    key, n = (frequent.column(c).to_numpy() for c in ("key", "n"))
    order = np.argsort(key)
    key, n = (key[order], n[order]) if total else (np.array([END_WORD]), np.array([0]))
    sent = spark.sparkContext.broadcast((key, n, total))

    schema = StructType([StructField("row", LongType()), rows.schema["id"], StructField("held_out", BooleanType()), StructField("n_tokens", LongType()),
                         StructField("n_known", LongType()), StructField("log_counts", DoubleType()), StructField("score", DoubleType()),
                         StructField("rare", ArrayType(LongType()))])
    met = context_chances(counts.where("kind = 1").select("key", "chunk", "tails", "counts"), folder)
    texts.groupBy("chunk").cogroup(met.groupBy("chunk")).applyInArrow(_score(sent), schema).write.parquet(f"{folder}/scored")
    sent.unpersist()
    scored = spark.read.schema(schema).parquet(f"{folder}/scored")
    rare = scored.select("row", F.explode("rare").alias("key")).join(words.where(F.col("n") < least), "key")
    rare = rare.groupBy("row").agg(F.count(F.lit(1)).alias("also_known"), F.sum(F.log10(F.col("n") + 1)).alias("also"))
    base = F.col("log_counts") + F.coalesce("also", F.lit(0.0)) - F.col("n_tokens") * math.log10(total + distinct + 1)
    return scored.drop("rare").join(rare, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens", (F.col("n_known") + F.coalesce("also_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), "score")
