"""Quality measures against plain Python, and learned accuracies on votes drawn here."""

import random
import re

from pyspark.sql import functions as F

from ossmill.llm.quality_rules import judge, learn_accuracies


def expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed)


def test_measures(spark):
    r = random.Random(2)
    texts = [None, "", " \n ", "a", "a a", "a a a a", "  x y", "a\n\na\n a\nb\nb\nb", "é#é <b> 😀|\x0b\x0cz \x1cq"]
    texts += ["".join(r.choice(["a", "bb", "ç", "#", " ", " ", "\n", "\t"]) for _ in range(r.randrange(400))) for _ in range(40)]
    texts += [" ".join(f"w{r.randrange(200)}" for _ in range(r.randrange(40, 400))) for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_words", F.lit("clash"))
    rows = judge(docs).collect()
    got = {x.doc_id: tuple(x)[1:7] for x in rows}
    assert got == {k: expected(t) for k, t in enumerate(texts)}
    assert not any(x.kept and x.base_failed for x in rows)
    assert judge(docs.where("false")).count() == 0


def test_learns_which_rules_are_accurate():
    r = random.Random(3)
    counts = {}
    for _ in range(20000):
        good = r.random() < 0.7
        vote = tuple(0 if r.random() < 0.2 else (1 if good == (r.random() < a) else -1) for a in (0.95, 0.9, 0.6))
        counts[vote] = counts.get(vote, 0) + 1
    share, accuracy = learn_accuracies(sorted(counts.items()))
    assert abs(share - 0.7) < 0.05
    for (for_good, for_bad), true in zip(accuracy, (0.95, 0.9, 0.6)):
        assert abs(for_good - true) < 0.05 and abs(for_bad - true) < 0.07
