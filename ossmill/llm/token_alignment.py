"""Align the tokens that two tokenizers make of the same texts.

Both tokenizers read a text with one space in front: a byte-level BPE (A) gets
the space from us, a SentencePiece model (B) adds it itself. Each token covers
a range of the text's bytes. Ranges of both sides, sorted by start, belong to
one group until a start reaches the furthest end so far; there both sides end
a token, so groups are the smallest pieces that both divide alike.

Where neither vocabulary has a token with a space after a visible character, a
text can be cut before such spaces, and each distinct part of a slice of texts
is encoded and aligned once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from ossmill.config import new_run_dir
from ossmill.llm.arrays import ragged, text_slices

_SPACE_AFTER_SIGN = re.compile(r"\S ")
#: How byte-level BPE divides a text before it merges bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Parts that are encoded as one text.
JOINED_PARTS = 1000

_PART_START = re.compile(r"(?<=\S)(?= )")


def _byte_level_bytes(token: str) -> bytes:
    """The bytes of a byte-level BPE entry: visible Latin-1 signs stand for themselves, the signs from U+0100 for the other bytes in order."""
    return b"".join(_BYTE_OF[sign] if sign in _BYTE_OF else sign.encode() for sign in token)


_SHOWN = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_HIDDEN = sorted(set(range(256)) - set(_SHOWN))
_BYTE_OF = {chr(b): bytes([b]) for b in _SHOWN} | {chr(256 + k): bytes([b]) for k, b in enumerate(_HIDDEN)}


def _piece_bytes(piece: str) -> bytes:
    """The bytes of a SentencePiece entry: U+2581 is a space, and <0xHH> a single byte."""
    byte = re.fullmatch(r"<0x([0-9A-F]{2})>", piece)
    return bytes.fromhex(byte[1]) if byte else piece.replace("▁", " ").encode()


def token_groups(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group number of every A and every B token, for two gapless rows of tokens given by their end bytes."""
    starts = np.concatenate([[0], a_ends[:-1], [0], b_ends[:-1]]) if len(a_ends) else np.zeros(0, np.int64)
    ends = np.concatenate([a_ends, b_ends])
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    breaks = np.zeros(len(order), np.int64)
    breaks[1:] = starts[order][1:] >= reach[:-1]
    groups = np.empty(len(order), np.int64)
    groups[order] = np.cumsum(breaks)
    return groups[:len(a_ends)], groups[len(a_ends):]


def overlapping_tokens(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all A and B tokens that share a byte. They are always of one group."""
    a_starts = np.concatenate([[0], a_ends])[:len(a_ends)]
    first = np.searchsorted(b_ends, a_starts, "right")
    last = np.searchsorted(b_ends, a_ends, "left")
    many = last - first + 1
    return np.repeat(np.arange(len(a_ends)), many), ragged(first, many)


class Aligner:
    """Aligns texts under one pair of tokenizer files.

    The ids of the byte-level BPE must be in the order of its merges, as in files that training writes. Then they are
    ranks, and `tiktoken` gives the same tokens as `tokenizers` in a quarter of the time.
    """

    def __init__(self, byte_bpe_file: str, piece_file: str):
        vocabulary = Tokenizer.from_file(byte_bpe_file).get_vocab(with_added_tokens=False)
        ranks = {_byte_level_bytes(token): rank for token, rank in vocabulary.items()}
        self._a = Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self._b = SentencePieceProcessor(model_file=piece_file)
        names = {rank: token for token, rank in ranks.items()}
        self._a_bytes = [names.get(k, b"") for k in range(max(names) + 1)]
        self._b_bytes = [_piece_bytes(self._b.id_to_piece(k)) for k in range(self._b.get_piece_size())]
        self._a_sizes, self._b_sizes = (np.array(list(map(len, names)), np.int64) for names in (self._a_bytes, self._b_bytes))
        self.b_size = len(self._b_bytes)
        # A blank at the end of a text is a part that B can't be given alone.
        self._blank = self._b.encode("a ")[len(self._b.encode("a")):]
        crossing = any(_SPACE_AFTER_SIGN.search(token.decode(errors="replace")) for token in self._a_bytes + self._b_bytes)
        self._cuts = _PART_START if self._blank and not crossing else re.compile(r"(?!)")

    def parts(self, text: str | None) -> list[str]:
        """A text with a space in front, in parts that both tokenizers encode on their own."""
        return self._cuts.split(" " + text) if text else []

    def _encode(self, parts: list[str]) -> tuple[list[int], np.ndarray, np.ndarray]:
        """The numbers of the parts that their tokens spell, and the A and B ids of these parts, one after another.

        Parts that end in a visible character are encoded in one text.
        """
        joined = [k for k, part in enumerate(parts) if not part[-1].isspace()]
        texts = [joined[k:k + JOINED_PARTS] for k in range(0, len(joined), JOINED_PARTS)]
        texts += [[k] for k, part in enumerate(parts) if part[-1].isspace()]
        spelled, sides = [], ([], [])
        for numbers in texts:
            text = "".join([parts[k] for k in numbers])
            a = self._a.encode_ordinary(text)
            b = self._b.encode(text[1:]) if text != " " else self._blank
            if all(b"".join([names[t] for t in ids]) == text.encode() for names, ids in ((self._a_bytes, a), (self._b_bytes, b))):
                spelled += numbers
                sides[0].append(a)
                sides[1].append(b)
            elif len(numbers) > 1:
                texts += [[k] for k in numbers]
        return spelled, *(np.array([t for ids in side for t in ids], np.int64) for side in sides)

    def align_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]:
        """Links of all parts, one after another; per part their bounds, its numbers of A and B tokens, and its groups.

        A part that the tokens of a side don't spell has no groups: ''.
        """
        spelled, a, b = self._encode(parts)
        a_ends, b_ends = np.cumsum(self._a_sizes[a]), np.cumsum(self._b_sizes[b])
        a_group, b_group = token_groups(a_ends, b_ends)
        of_a, of_b = overlapping_tokens(a_ends, b_ends)
        together = a_ends[of_a] == b_ends[of_b]
        link_ends, links = a_ends[of_a[together]], a[of_a[together]] * self.b_size + b[of_b[together]]
        # All tokens by group, A before B, each with the sign that follows it.
        group, side = np.concatenate([a_group, b_group]), np.repeat([0, 1], [len(a), len(b)])
        order = np.lexsort((side, group))
        group, side = group[order], side[order]
        more = np.append((group[1:] == group[:-1]) & (side[1:] == side[:-1]), np.zeros(min(1, len(order)), bool))
        signs = np.where(more, ",", np.where(side == 0, "|", ";")).tolist()
        written = [f"{token}{sign}" for token, sign in zip(np.concatenate([a, b])[order].tolist(), signs)]
        part_ends = np.concatenate([[0], np.cumsum([len(parts[k].encode()) for k in spelled])])
        cuts = [np.searchsorted(ends, part_ends, "right") for ends in (a_ends, b_ends, link_ends)]
        bounds, counts, groups = np.zeros((2, len(parts)), np.int64), np.zeros((2, len(parts)), np.int64), [""] * len(parts)
        bounds[:, spelled] = cuts[2][:-1], cuts[2][1:]
        counts[:, spelled] = np.diff(cuts[0]), np.diff(cuts[1])
        token_cuts = (cuts[0] + cuts[1]).tolist()
        for k, start, end in zip(spelled, token_cuts, token_cuts[1:]):
            groups[k] = "".join(written[start:end])
        return links, bounds, counts, groups

    def align(self, texts: list[str | None]) -> dict[str, object]:
        """Columns of `align_texts`, without the id, for some texts."""
        listed = [self.parts(text) for text in texts]
        place: dict[str, int] = {}
        of = np.array([place.setdefault(part, len(place)) for parts in listed for part in parts], np.int64)
        links, (first, last), (n_a, n_b), groups = self.align_parts(list(place))
        cuts = np.concatenate([[0], np.cumsum([len(parts) for parts in listed])]).astype(np.int64)
        text_of = np.repeat(np.arange(len(texts)), np.diff(cuts))
        good = np.ones(len(texts), bool)
        good[text_of[n_a[of] == 0]] = False
        written = ["".join([groups[part] for part in of[cuts[k]:cuts[k + 1]].tolist()])[:-1] if good[k] else "" for k in range(len(texts))]
        text_of, of = text_of[good[text_of]], of[good[text_of]]
        n_links = last - first
        totals = [np.bincount(text_of, counts[of], len(texts)).astype(np.int64) for counts in (n_a, n_b, n_links)]
        # Equal links of one text become one, with the number of times.
        at = ragged(first[of], n_links[of])
        span = len(self._a_bytes) * self.b_size
        found, times = np.unique(np.repeat(text_of, n_links[of]) * span + links[at], return_counts=True)
        found_cuts = pa.array(np.searchsorted(found, np.arange(len(texts) + 1) * span).astype(np.int32))
        return {
            "n_a": totals[0], "n_b": totals[1], "n_links": totals[2],
            "n_groups": [text.count(";") + 1 if text else 0 for text in written],
            "groups": written,
            "pairs": pa.ListArray.from_arrays(found_cuts, pa.array(found % span)),
            "times": pa.ListArray.from_arrays(found_cuts, pa.array(times.astype(np.int32))),
        }


_aligners: dict[tuple[str, str], Aligner] = {}


def aligner(byte_bpe_file: str, piece_file: str) -> Aligner:
    """One aligner per pair of files and Python process."""
    files = (byte_bpe_file, piece_file)
    if files not in _aligners:
        _aligners[files] = Aligner(*files)
    return _aligners[files]


def _counts(*names: str) -> list[StructField]:
    return [StructField(name, LongType()) for name in names]


def align_texts(docs: DataFrame, byte_bpe_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, n_a, n_b, n_links, n_groups, groups, pairs and times.

    `groups` lists the token ids of all groups, as in `a1,a2|b1;a3|b2,b3`. A link is an A and a B token that
    end at the same byte; `pairs` has the distinct linked ids as A id * size of B's vocabulary + B id, `times` how
    often each occurs. A null or empty text has no tokens, nor has one that the tokens of either side don't spell
    byte by byte. Special tokens inside texts are plain text. Ids can be null or repeat, and other columns are not read.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(byte_bpe_file, piece_file)
        for batch in text_slices(batches):
            columns = both.align(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("id"), *(c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values())],
                                             names=["id", *columns])

    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    schema = StructType([rows.schema["id"], *_counts("n_a", "n_b", "n_links", "n_groups"), StructField("groups", StringType()),
                         StructField("pairs", ArrayType(LongType())), StructField("times", ArrayType(IntegerType()))])
    return rows.mapInArrow(align, schema)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many links of all texts have each pair of ids: pair and n."""
    listed = aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    return listed.groupBy(F.col("link.pairs").alias("pair")).agg(F.sum("link.times").alias("n"))


def with_pair_support(aligned: DataFrame, b_size: int) -> DataFrame:
    """Add n_best, the links whose pair is the most frequent of its B id (ties included), and count_sum, the pair counts summed over links.

    Of two tokens that end together, one is a suffix of the other. So there are at most as many pairs as
    the vocabularies' tokens have suffixes, whatever the corpus, and their counts are sent to every task.
    """
    counted = pair_counts(aligned).toArrow()
    pairs, counts = (np.asarray(counted[name].combine_chunks()) for name in ("pair", "n"))
    order = np.argsort(pairs)
    pairs, counts = pairs[order], counts[order]
    highest = np.zeros(b_size, np.int64)
    np.maximum.at(highest, pairs % b_size, counts)
    table = aligned.sparkSession.sparkContext.broadcast((pairs, counts, counts == highest[pairs % b_size]))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = table.value
        for batch in batches:
            at = np.searchsorted(pairs, np.asarray(batch.column("pairs").flatten()))
            times = np.asarray(batch.column("times").flatten()).astype(np.int64)
            sizes = np.asarray(batch.column("pairs").value_lengths())
            cuts = np.concatenate([[0], np.cumsum(sizes)])
            sums = [np.concatenate([[0], np.cumsum(values)]) for values in (times * best[at], times * counts[at])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *(pa.array(total[cuts[1:]] - total[cuts[:-1]]) for total in sums)],
                                             names=[*batch.schema.names[:-2], "n_best", "count_sum"])

    rest = [c for c in aligned.columns if c not in ("pairs", "times")]
    schema = StructType([*(aligned.schema[c] for c in rest), *_counts("n_best", "count_sum")])
    return aligned.select(*rest, "pairs", "times").mapInArrow(add, schema)


def alignment_report(docs: DataFrame, byte_bpe_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts of every text's tokens, groups and links, a checksum of its groups, and how common its links are in all texts."""
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "token-alignment")
    checksum = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    found = align_texts(docs, byte_bpe_file, piece_file, id_col, text_col).withColumn("groups_sha256", checksum).drop("groups")
    found.write.parquet(folder)
    aligned = spark.read.schema(found.schema).parquet(folder)
    report = with_pair_support(aligned, aligner(byte_bpe_file, piece_file).b_size)
    return report.select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
