"""Find documents that contain texts of a benchmark, also with some edits.

If a text of m characters lies in a document with at most e edits, the two
share at least m + 1 - q - q * e grams of q characters, all within e diagonals
of each other. So shared grams are counted in diagonal bands that overlap by
half, bands that reach the bound are kept, and a banded alignment of the
region confirms the match. Upper and lower case A-Z and kinds of white space
count as equal. Texts are compared as UTF-8 bytes.

A document may also hold only a part of a text, or one with many edits in one
place. So the halves that begin at its start, its first quarter and its middle
are searched like texts of their own, which finds any three quarters in a row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from ossmill.config import new_run_dir
from ossmill.llm.arrays import BLOCK, BYTE_CODES, RangeHash, lower_ascii, ragged, text_bytes, text_slices

GRAM = 12
#: Edits allowed per character of a benchmark text. GRAM * EDIT_SHARE must be under 1.
EDIT_SHARE = 0.06
#: Fewest characters of a half that is searched by itself; shorter ones may be common phrases.
LEAST_HALF = 40
#: Bytes of benchmark text that tasks hold at a time. A larger benchmark takes several passes.
PASS_BYTES = 6_000_000
_TABLE_BITS = 24


def fold(data: np.ndarray) -> np.ndarray:
    data = lower_ascii(data)
    return np.where((data >= 9) & (data <= 13), np.uint8(32), data)


def edits_allowed(length: int, share: float = EDIT_SHARE, gram: int = GRAM) -> int:
    """The budget of a text; less where the gram bound would fall under 1."""
    return max(0, min(int(length * share), (length - gram) // gram))


def aligned(pattern: np.ndarray, region: np.ndarray, budget: int, band: int, before: int = 0) -> tuple[int, int] | None:
    """Least edits that turn the pattern into a part of the region, and where that part ends, within the budget.

    The part may start anywhere in the first `band` bytes of the region, and cells further than that
    from the diagonal are not filled. `before` places in front of the region hold no byte; ends count them.
    """
    exact = region.tobytes().find(pattern.tobytes())
    if exact >= 0:
        return 0, before + exact + len(pattern)
    width = band + 1
    far = len(pattern) + band + 1
    steps = np.arange(width)
    row = np.zeros(width, dtype=np.int64)
    valid = before + len(region)
    text = np.full(max(valid, far + width), -1)
    text[before:valid] = region
    for i, byte in enumerate(pattern):
        # Cell j of row i stands for the region's first i + j bytes.
        change = row + (text[i:i + width] != byte)
        skip = np.append(row[1:], far) + 1
        row = np.minimum(change, skip)
        row = np.minimum.accumulate(row - steps) + steps
        row[i + 1 + steps > valid] = far
        if row.min() > budget:
            return None
    best = int(row.argmin())
    return int(row[best]), len(pattern) + best


class BenchmarkIndex:
    """The grams of benchmark texts, each with its text and place."""

    def __init__(self, texts: list[str], gram: int = GRAM, share: float = EDIT_SHARE):
        data, offsets = text_bytes(pa.array(texts, pa.string()))
        self.gram, self.data, self.offsets = gram, fold(data), offsets
        lengths = np.diff(offsets)
        self.budgets = np.array([edits_allowed(int(n), share, gram) for n in lengths], dtype=np.int64)
        self.bounds = lengths + 1 - gram - gram * self.budgets
        at = ragged(offsets[:-1], np.maximum(0, lengths - gram + 1))
        grams = RangeHash(BYTE_CODES[self.data]).windows(gram)[at] if len(at) else np.zeros(0, np.uint64)
        order = np.argsort(grams)
        self.grams, self.at = grams[order], at[order]
        self.text = np.searchsorted(offsets, self.at, "right") - 1
        self.maybe = np.zeros(1 << _TABLE_BITS, dtype=bool)
        self.maybe[(self.grams >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)] = True

    def shared(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place in data, place in the index) of every shared gram."""
        found = []
        for at in range(0, len(data) - self.gram + 1, BLOCK):
            hashes = RangeHash(BYTE_CODES[data[at:at + BLOCK + self.gram - 1]]).windows(self.gram)
            near = np.flatnonzero(self.maybe[(hashes >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)])
            first = np.searchsorted(self.grams, hashes[near], "left")
            count = np.searchsorted(self.grams, hashes[near], "right") - first
            found.append((np.repeat(near + at, count), ragged(first, count)))
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2

    def matches(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """(document, benchmark text, start, end, edits) of the best match of each pair."""
        data = fold(data)
        place, entry = self.shared(data)
        document = np.searchsorted(offsets, place, "right") - 1
        inside = place + self.gram <= offsets[document + 1]
        place, entry, document = place[inside], entry[inside], document[inside]
        text = self.text[entry]
        diagonal = (place - offsets[document]) - (self.at[entry] - self.offsets[text]) + len(self.data)
        step = self.budgets[text] + 1
        found: dict[tuple[int, int], tuple[int, int, int]] = {}
        # Two diagonals at most `step` - 1 apart share a band of twice that width in one of two layouts.
        for shift in (0, 1):
            band = (diagonal + shift * step) // (2 * step)
            order = np.lexsort((band, text, document))
            keys = np.stack([document[order], text[order], band[order]])
            new = np.flatnonzero(np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)])) if len(order) else order
            count = np.diff(np.append(new, len(order)))
            for k in new[count >= np.maximum(1, self.bounds[keys[1, new]])] if len(order) else []:
                doc, item, at = (int(x) for x in keys[:, k])
                budget = int(self.budgets[item])
                pattern = self.data[self.offsets[item]:self.offsets[item + 1]]
                own = data[offsets[doc]:offsets[doc + 1]]
                low = at * 2 * (budget + 1) - shift * (budget + 1) - len(self.data) - budget
                region = own[max(0, low):max(0, low + len(pattern) + 5 * (budget + 1))]
                if hit := aligned(pattern, region, budget, 4 * (budget + 1), max(0, -low)):
                    edits, end = hit
                    value = (edits, max(0, low + end - len(pattern) - edits), low + end)
                    found[doc, item] = min(value, found.get((doc, item), value))
        for (doc, item), (edits, start, end) in sorted(found.items()):
            yield doc, item, start, end, edits


def with_halves(texts: list[str], least: int = LEAST_HALF) -> tuple[list[str], list[int], list[int]]:
    """All texts, then their halves; for each the number of its text, and 0 for the whole or 1 to 3 for the quarter where a half begins."""
    found = [(text, k, 0) for k, text in enumerate(texts)]
    for k, text in enumerate(texts):
        if len(text) >= 2 * least:
            cuts = [len(text) * q // 4 for q in range(5)]
            found += [(text[cuts[q]:cuts[q + 2]], k, q + 1) for q in range(3)]
    return tuple(list(x) for x in zip(*found)) if found else ([], [], [])


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document and benchmark text it contains: document id, item id, start, end (bytes), edits and part.

    Part is 0 if the whole text was found, else 1, 2 or 3 for the half that begins at its first, second or third
    quarter; start, end and edits are those of that part. Of several halves, the one with the fewest edits counts.
    Benchmark texts that are null or shorter than a gram match nothing, as do null documents. Repeated
    documents and items each get rows of their own. Other columns are not read.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "leaks")
    items = benchmark.select(F.col(f"`{item_id}`").alias("item"), F.col(f"`{item_text}`").alias("text")).where(F.octet_length("text") >= GRAM)
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, math.ceil(size / PASS_BYTES))
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    schema = StructType([StructField("id", rows.schema["id"].dataType), StructField("item", items.schema["item"].dataType),
                         *(StructField(c, LongType()) for c in ("start", "end")), StructField("edits", IntegerType()), StructField("part", IntegerType())])
    for k in range(passes):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k).collect()
        sent = spark.sparkContext.broadcast(([r["item"] for r in own], [r["text"] for r in own]))
        rows.mapInArrow(_match(sent, items.schema["item"].dataType.typeName() == "string"), schema).write.parquet(f"{folder}/pass={k}")
        sent.unpersist()
    return spark.read.schema(schema).parquet(*[f"{folder}/pass={k}" for k in range(passes)])


def _match(sent, text_ids: bool):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts = sent.value
        searched, whole, part = with_halves(texts)
        index = BenchmarkIndex(searched)
        for batch in text_slices(batches):
            best: dict[tuple[int, int], tuple[bool, int, int, int, int]] = {}
            for doc, k, start, end, edits in index.matches(*text_bytes(batch.column("text"))):
                match = (part[k] > 0, edits, part[k], start, end)
                best[doc, whole[k]] = min(match, best.get((doc, whole[k]), match))
            found = [(*pair, *match[1:]) for pair, match in sorted(best.items())]
            doc, item, edits, parts, start, end = (list(x) for x in zip(*found)) if found else ([],) * 6
            kind = pa.string() if text_ids else pa.int64()
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(doc, pa.int64())), pa.array([ids[k] for k in item], kind),
                 pa.array(start, pa.int64()), pa.array(end, pa.int64()), pa.array(edits, pa.int32()), pa.array(parts, pa.int32())],
                names=["id", "item", "start", "end", "edits", "part"])

    return match
