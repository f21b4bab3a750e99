"""Near-duplicate groups against all pairs of made-up texts."""

import random
import re

from pyspark.sql import functions as F

from ossmill.llm.near_duplicates import near_duplicate_groups, one_of_each_group


def expected(rows, similar=85):
    sets = []
    for _, text in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", low)
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))

    def root(k):
        while group[k] != k:
            k = group[k]
        return k

    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= similar * (len(sets[a]) + len(sets[b]) - both):
                group[root(a)] = root(b)
    least = {}
    for k, (doc, _) in enumerate(rows):
        least[root(k)] = min(doc, least.get(root(k), doc))
    return [(doc, len(sets[k]), least[root(k)], doc == least[root(k)]) for k, (doc, _) in enumerate(rows)]


def test_groups_equal_all_pairs(spark):
    r = random.Random(5)
    word = lambda: "".join(r.choice("abcdé") for _ in range(3))
    texts = [None, "", " \n", "One", "one ", "two words", "Two\tWords", "x " * 300]
    for size in (20, 60, 200):
        base = [word() for _ in range(size)]
        for _ in range(40):  # copies with none to a few words changed, some of them just under the bound
            copy = list(base)
            for _ in range(r.randrange(0, 2 + size // 40)):
                copy[r.randrange(size)] = word()
            texts.append(" ".join(copy[r.randrange(0, 3):]))
    texts += [" ".join(word() for _ in range(r.randrange(1, 90))) for _ in range(60)]
    ids = r.sample(range(1000), len(texts))
    rows = list(zip(ids, texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component", F.lit("clash"))
    assert sorted(tuple(r)[:4] for r in near_duplicate_groups(docs).collect()) == sorted(expected(rows))


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (None, "c"), (2, None)], "doc_id long, text string")
    got = sorted((tuple(r)[:4] for r in near_duplicate_groups(docs).collect()), key=str)
    assert got == sorted([(1, 1, 1, True), (1, 1, 1, True), (None, 1, 1, False), (None, 1, None, True), (2, 0, 2, True)], key=str)
    assert near_duplicate_groups(docs.where("false")).count() == 0
    assert sorted(map(tuple, one_of_each_group(docs).collect()), key=str) == sorted([(1, "a b"), (None, "c"), (2, None)], key=str)
