"""Token alignment against whole texts encoded and grouped in plain Python."""

import hashlib
import os
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ossmill.llm import token_alignment

BYTE_BPE, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))

TEXTS = ["The cat sat.\n\n  On the mat!", "naïve 😀 café ", "<|endoftext|> is <s> plain <0x41>", "a\u2581b", " ", "  x  y\t \n", None, "", "don't  stop\u00a0 now",
         "The cat sat.", "The cat sat.", "x" * 3000 + " " * 50, "日本語 のテキスト", "tabs\t\tand\r\nlines \n"]


def _plain(text):
    """Ids of both sides with their end bytes; nothing if a side does not spell the text."""
    if not text:
        return [], []
    tokenizer, pieces = Tokenizer.from_file(BYTE_BPE), SentencePieceProcessor(model_file=PIECES)
    tokenizer.encode_special_tokens = True
    sides = []
    for ids, names in ((tokenizer.encode(" " + text, add_special_tokens=False).ids, lambda t: token_alignment._byte_level_bytes(tokenizer.id_to_token(t))),
                       (pieces.encode(text), lambda t: token_alignment._piece_bytes(pieces.id_to_piece(t)))):
        spelled, side = b"", []
        for token in ids:
            spelled += names(token)
            side.append((token, len(spelled)))
        if spelled != (" " + text).encode():
            return [], []
        sides.append(side)
    return sides


def test_report_equals_plain_python(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("pairs", F.lit("own"))
    aligned = [_plain(text) for text in TEXTS]
    links = [[(a, b) for a, a_end in left for b, b_end in right if a_end == b_end] for left, right in aligned]
    counts = Counter(link for found in links for link in found)
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    expected = []
    for doc_id, ((left, right), found) in enumerate(zip(aligned, links)):
        groups, start = [], 0
        for end in sorted({e for _, e in left} & {e for _, e in right}):
            groups.append("|".join(",".join(str(t) for t, e in side if start < e <= end) for side in (left, right)))
            start = end
        expected.append((doc_id, len(left), len(right), len(groups), len(found), sum(counts[link] == best[link[1]] for link in found),
                         sum(counts[link] for link in found), hashlib.sha256(";".join(groups).encode()).hexdigest() if left else ""))
    report = token_alignment.alignment_report(docs.repartition(3), BYTE_BPE, PIECES)
    assert sorted(map(tuple, report.collect())) == expected
    assert expected[3][1] == 0 and expected[0][1] > 0


def test_empty_table_and_repeated_ids(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.alignment_report(nothing, BYTE_BPE, PIECES).count() == 0
    twice = spark.createDataFrame([(None, "a b"), (None, "a b")], "doc_id long, text string")
    assert [r.n_a for r in token_alignment.alignment_report(twice, BYTE_BPE, PIECES).collect()] == [2, 2]


def test_overlapping_tokens_are_of_one_group():
    a_ends, b_ends = np.array([1, 4, 6, 9]), np.array([2, 4, 5, 9])
    a, b = token_alignment.overlapping_tokens(a_ends, b_ends)
    assert list(zip(a.tolist(), b.tolist())) == [(0, 0), (1, 0), (1, 1), (2, 2), (2, 3), (3, 3)]
    assert [g.tolist() for g in token_alignment.token_groups(a_ends, b_ends)] == [[0, 0, 1, 1], [0, 0, 1, 1]]
