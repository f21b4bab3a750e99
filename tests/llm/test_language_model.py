"""The word model against plain counts, and the byte model against direct mixing over a tree."""

import collections
import functools
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ossmill.llm import language_model
from ossmill.llm.language_model import END, score_texts

DEPTH = 6


def tokens(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", low)


def byte_steps(text):
    """(context, byte) of a text, the nearest symbol first."""
    stream = " ".join(tokens(text)).encode() + bytes([END])
    padded = [END] * DEPTH + list(stream)
    return [(tuple(padded[k:k + DEPTH][::-1]), b) for k, b in enumerate(stream)]


def tree_score(training, text):
    """Context-tree weighting with a dictionary of nodes, without tables."""
    counts = collections.defaultdict(lambda: [0, 0])
    for context, byte in (step for t in training for step in byte_steps(t)):
        for level in range(8):
            for depth in range(DEPTH + 1):
                counts[context[:depth], level, byte >> (8 - level)][byte >> (7 - level) & 1] += 1
    children = collections.defaultdict(set)
    for context, *choice in counts:
        if context:
            children[context[:-1], *choice].add(context)

    def estimate(a, b):
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    @functools.cache
    def weighted(context, *choice):
        own = estimate(*counts.get((context, *choice), (0, 0)))
        if len(context) == DEPTH:
            return own
        return np.logaddexp(own, sum(weighted(c, *choice) for c in children[context, *choice])) - math.log(2)

    total = 0.0
    for context, byte in byte_steps(text):
        for level in range(8):
            choice = (level, byte >> (8 - level))
            bit, chance = byte >> (7 - level) & 1, None
            for depth in range(DEPTH, -1, -1):
                seen = counts.get((context[:depth], *choice), (0, 0))
                here = (seen[bit] + 0.5) / (sum(seen) + 1)
                if depth < DEPTH:
                    share = math.exp(estimate(*seen) - math.log(2) - weighted(context[:depth], *choice))
                    here = share * here + (1 - share) * chance
                chance = here
            total += math.log10(chance)
    return total


@pytest.mark.parametrize("frequent", [1_000_000, 5])
def test_scores(spark, frequent, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", frequent)
    r = random.Random(4)
    texts = [None, "", " \n", "A", "é #1  x"] + [" ".join(r.choice(["the", "Cat", "sat", "on", "é", f"w{r.randrange(30)}"]) for _ in range(r.randrange(1, 12))) for _ in range(40)]
    texts += texts[9:12]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([*rows, (7, texts[7])], "doc_id long, text string").withColumn("row", F.lit("clash"))
    rows.append((7, texts[7]))
    training = [t for k, t in rows if zlib.crc32(str(k).encode()) % 7 != 2]
    counts = collections.Counter(w for t in training for w in [*tokens(t), None])
    total, bottom = sum(counts.values()), math.log10(sum(counts.values()) + len(counts) + 1)
    got = score_texts(docs).collect()
    assert len(got) == len(rows)
    for row in got:
        own = [*tokens(texts[row.doc_id]), None]
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert row.base_score == pytest.approx(sum(math.log10(counts[w] + 1) - bottom for w in own))
    for row in got[:8]:
        assert row.score == pytest.approx(tree_score(training, texts[row.doc_id]), rel=1e-4)


def test_empty_table(spark):
    assert score_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_zones_merge_whole(monkeypatch):
    monkeypatch.setattr(language_model, "SLICE_CONTEXTS", 3)
    r, counts, rows = random.Random(5), collections.Counter(), []
    for chunk in range(4):
        own = collections.Counter(r.choice([0, 1, 1, 7]) << language_model.ZONE_BITS | r.randrange(20) << 27 for _ in range(40))
        keys = np.array(sorted(own))
        zones = language_model.zone_rows(keys, np.array([own[k] for k in keys]), chunk)
        assert language_model.contexts_of(zones).tolist() == keys.tolist()
        rows += [zones.slice(k, 1) for k in range(len(zones))]
        counts += own
    merged = list(language_model._merge(iter(sorted(rows, key=lambda z: z.column("key")[0].as_py()))))
    keys = np.concatenate([language_model.contexts_of(z) for z in merged])
    assert dict(zip(keys.tolist(), np.concatenate([language_model.unpack(z.column("counts"), np.int64)[0] for z in merged]).tolist())) == counts
    assert [z for batch in merged for z in batch.column("key").to_pylist()] == [0, 1, 7]
    parts = [set((keys[part] >> language_model.ZONE_BITS).tolist()) for part in language_model.whole_zones(keys)]
    assert parts == [{0}, {1}, {7}]
