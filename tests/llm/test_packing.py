"""Packing: complete, gapless, and as good as one-by-one best fit on made-up texts."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ossmill.llm.packing import pack, plan_packing

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def best_fit(lengths, capacity):
    gaps = []
    for n in sorted(lengths, reverse=True):
        fitting = [g for g in gaps if g >= n]
        if fitting:
            gaps.remove(min(fitting))
            gaps.append(min(fitting) - n)
        else:
            gaps.append(capacity - n)
    return len(gaps)


def test_plan_equals_one_by_one_best_fit():
    r = random.Random(1)
    for capacity in (7, 30, 100):
        for _ in range(60):
            lengths = [r.randrange(1, capacity + 1) for _ in range(r.randrange(1, 120))]
            counts = {n: lengths.count(n) for n in lengths}
            used = defaultdict(list)
            for length, rank, number, first, offset, each in plan_packing(counts, capacity):
                for k in range(number):
                    used[first + k // each].append((offset + k % each * length, length))
                counts[length] -= number
            assert not any(counts.values())
            for parts in used.values():
                end = 0
                for offset, length in sorted(parts):
                    assert offset == end
                    end += length
                assert end <= capacity
            assert len(used) == best_fit(lengths, capacity)


def test_pack(spark):
    r = random.Random(2)
    texts = [None, "", " ", "a"] + [" ".join(r.choice(["one", "two", "Drei!"]) for _ in range(r.randrange(1, 150))) for _ in range(80)]
    rows = [*enumerate(texts), (5, texts[5])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("rank", F.lit("clash"))
    got = pack(docs, FILE, capacity=50).collect()
    tokenizer = Tokenizer.from_file(FILE)
    expected, lengths = [], []
    for doc, text in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], dtype="<u4")
        cuts = [0, *range((len(ids) - 1) % 50 + 1, len(ids) + 1, 50)]
        for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            expected.append((doc, k, a, b - a, zlib.crc32(ids[a:b].tobytes())))
            lengths.append(b - a)
    assert sorted(tuple(x)[:5] for x in got) == sorted(expected)
    sequences = defaultdict(list)
    for x in got:
        sequences[x.sequence_id].append((x.offset, x.length))
    for parts in sequences.values():
        assert [o for o, _ in sorted(parts)] == np.cumsum([0, *(n for _, n in sorted(parts))])[:-1].tolist()
        assert sum(n for _, n in parts) <= 50
    assert len(sequences) == best_fit(lengths, 50)
    assert pack(docs.where("false"), FILE).count() == 0
