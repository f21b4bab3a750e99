"""Token ids and token files against the tokenizer itself."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ossmill.llm.token_files import token_digest
from ossmill.llm.tokens import TextEncoder

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [
    None, "", " ", "  ", "a", " a", "a  b", "a   b", "a \nb", "a  \nb", "a\n b", "a \n b", "\t a\t \tb", "x   y",
    "a<|endoftext|> b <|endoftext|>x", "don't 's  they'll", "\x1c \x1c a", "a\x85 b \x85c", "é  é", "　 a", "a  b", "a \x0bb", "12 345  6,7",
]


@pytest.fixture(scope="module")
def reference():
    tokenizer = Tokenizer.from_file(FILE)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encoder_equals_tokenizer(reference):
    ids, offsets = TextEncoder(FILE).encode(pa.array(TEXTS))
    assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])] == [reference(t) for t in TEXTS]


def test_files_round_trip(spark, reference):
    rows = [(3 * len(TEXTS) - 2 * k, t) for k, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("start", F.lit("clash"))
    got = sorted(map(tuple, token_digest(docs, FILE).collect()))
    expected, start = [], 0
    for doc, text in sorted(rows):
        ids = np.array(reference(text) + [0], dtype="<u4")
        expected.append((doc, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert got == expected
    assert token_digest(docs.where("false"), FILE).count() == 0


def test_rows_without_or_with_the_same_id(spark, reference):
    docs = spark.createDataFrame([(None, "a"), (None, "b c"), (2, "d"), (2, "d")], "doc_id long, text string")
    got = token_digest(docs, FILE).orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, None, 2, 2]
    assert got[3].start + got[3].n_tokens == sum(len(reference(t)) + 1 for t in ("a", "b c", "d", "d"))
