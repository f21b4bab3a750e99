"""Removal of repeated bytes and words against brute force, on texts made up here."""

import collections
import random
import re
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ossmill.llm import passage_dedup, suffix_dedup


def made_up_texts(seed, alphabet):
    """Texts that share parts of a few passages, with nulls, blanks, loops and copies."""
    r = random.Random(seed)
    shared = ["".join(r.choice(alphabet) for _ in range(90)) for _ in range(6)]
    texts = [None, "", " \n\t ", "a", "ab " * 60, "x" * 200]
    for _ in range(60):
        parts = []
        for _ in range(r.randrange(1, 8)):
            passage = r.choice(shared)
            parts.append(passage[r.randrange(0, 30):r.randrange(40, 90)])
            parts.append("".join(r.choice("abcdefgh \n") for _ in range(r.randrange(0, 9))))
        texts.append("".join(parts))
    return texts + texts[8:12]


def covered(sequences, window):
    """Per sequence, which units a window covers that also starts elsewhere."""
    counts = collections.Counter(tuple(s[i:i + window]) for s in sequences for i in range(len(s) - window + 1))
    out = []
    for s in sequences:
        gone = [False] * len(s)
        for i in range(len(s) - window + 1):
            if counts[tuple(s[i:i + window])] > 1:
                gone[i:i + window] = [True] * window
        out.append(gone)
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_bytes(spark, seed):
    texts = made_up_texts(seed, "ab é")
    data = [(t or "").encode() for t in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("kept", F.lit("clash"))
    got = {r.id: r for r in suffix_dedup.remove_repeated_bytes(docs, window=24, grams=(7, 19)).collect()}
    assert len(got) == len(texts)
    for k, (raw, gone) in enumerate(zip(data, covered(data, 24))):
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        assert (got[k].n_bytes, got[k].n_removed, got[k].n_spans) == (len(raw), sum(gone), spans)
        assert bytes(got[k].kept) == bytes(b for b, g in zip(raw, gone) if not g)


@pytest.mark.parametrize(("seed", "bucket"), [(3, 20_000), (4, 3)])
def test_repeated_passages(spark, seed, bucket, monkeypatch):
    monkeypatch.setattr(passage_dedup, "BUCKET", bucket)
    texts = made_up_texts(seed, "ab  é")
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("spans", F.lit(1))
    got = {r.id: r for r in passage_dedup.remove_repeated_passages(docs, window=7, gram=3).collect()}
    assert len(got) == len(texts)
    for k, (own, gone) in enumerate(zip(words, covered(words, 7))):
        assert (got[k].n_words, got[k].n_removed) == (len(own), sum(gone))
        assert bytes(got[k].kept).decode() == " ".join(w for w, g in zip(own, gone) if not g)


def test_repeated_rows_and_ids(spark):
    rows = [(1, "one two three four five six seven")] * 2 + [(None, None), (1, "other words"), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bytes_cut = suffix_dedup.remove_repeated_bytes(docs, window=10, grams=(4, 8)).collect()
    words_cut = passage_dedup.remove_repeated_passages(docs, window=5, gram=2).collect()
    assert sorted(r.n_removed for r in bytes_cut) == [0, 0, 0, 33, 33]
    assert sorted(r.n_removed for r in words_cut) == [0, 0, 0, 7, 7]
    empty = docs.where("false")
    assert suffix_dedup.removal_report(empty).count() == 0
    assert passage_dedup.removal_report(empty).count() == 0


def test_cutting_takes_memory_for_a_few_texts_only():
    texts = ["made up " * 500] * 2000
    spans = pa.array([[{"start": 0, "n": 50}]] * len(texts), pa.list_(pa.struct([("start", pa.int32()), ("n", pa.int32())])))
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts), spans], names=["id", "text", "spans"])
    tracemalloc.start()
    rows = sum(len(cut) for cut in suffix_dedup._cut(400, whole_characters=True)([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == len(texts)
    assert peak < 80 << 20
