"""Language, URL and benchmark operators, and the whole pipeline, on small tables."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ossmill.llm import language_id, suffix_dedup, url_filter
from ossmill.llm.decontaminate import find_leaks
from ossmill.llm.language_id import held_out_predictions

DATA = os.environ["TEST_DATA_DIR"]


def test_languages(spark):
    docs = spark.read.parquet(os.path.join(DATA, "sf0.01", "documents.parquet"))
    odd = spark.createDataFrame([(-1, None, "en"), (-2, "", None), (-3, "12 !?", "de"), (None, "the of and", None)], "doc_id long, text string, lang string")
    rows = docs.select("doc_id", "text", "lang").unionByName(odd)
    found = held_out_predictions(rows)
    assert found.count() == rows.count()
    checked = found.where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert checked.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    assert {r.doc_id: r.lang_pred for r in found.where("doc_id < 0").collect()} == {-1: "und", -2: "und", -3: "und"}
    assert found.where("score not between 0 and 1 or score is null").isEmpty()
    assert held_out_predictions(rows.where("false")).count() == 0
    assert {r.lang_pred for r in held_out_predictions(odd.where("doc_id is null")).collect()} == {"und"}


def test_url_rules(spark):
    urls = {
        "http://a.NET/x": ("a.net", "/x", "net/", "block"), "https://www.Example.net/en/1?q": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"), "http://x.org/fr/#a": ("x.org", "/fr/", "org/fr/", "allow"),
        "http://net": ("net", "", None, "allow"), "nothing": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"), "http://h.io?x://y/z": ("h.io", "", None, "allow"),
    }
    rows = [(k, u) for k, u in enumerate(urls)]
    # Made-up pages: the path word "pills" on shop hosts is harmful, either alone is not.
    rows += [(100 + k, f"http://shop{k % 7}.example.io/{'pills' if k % 2 else 'books'}/{k}") for k in range(200)]
    pages = spark.createDataFrame(rows, "page_id long, url string").withColumn("tokens", F.lit("clash"))
    labels = spark.createDataFrame([(100 + k, k % 2) for k in range(150)] + [(100, None), (None, 1)], "doc_id long, toxic int")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge(pages, labels).collect()}
    assert len(got) == len(rows)
    assert [got[k] for k in range(len(urls))] == list(urls.values())
    assert all(got[100 + k][3] == ("block" if k % 2 else "allow") for k in range(200))
    assert url_filter.judge(pages.where("false"), labels.where("false")).count() == 0


def test_leaks(spark):
    r = random.Random(6)
    words = lambda n: " ".join("".join(r.choice("abcdefghij") for _ in range(r.randrange(2, 8))) for _ in range(n))
    items = [(k, words(30)) for k in range(6)] + [(6, None), (7, "short"), (8, "")]
    texts, expected = [None, "", "short", words(400)], set()
    for k, (_, item) in enumerate(items[:6]):
        edited = item.upper()[:40] + "X" + item[40:90] + item[92:]
        far = " ".join(w if i % 3 else "zzzz" for i, w in enumerate(item.split(" ")))
        texts += [words(50) + "\n" + item.replace(" ", "\n", 3) + words(20), edited, words(9) + far + words(9), item[:60]]
        expected |= {(len(texts) - 4, k), (len(texts) - 3, k)}
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").withColumn("item", F.lit("clash"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_leaks(docs, benchmark).collect()
    assert {(x.id, x.item) for x in found} == expected
    assert all(0 <= x.start < x.end <= len(texts[x.id]) and x.edits <= 10 for x in found)
    assert find_leaks(docs, benchmark.where("false")).count() == 0
    assert find_leaks(docs.where("false"), benchmark).count() == 0


def test_parts_of_benchmark_texts(spark):
    r = random.Random(9)
    words = lambda n: " ".join("".join(r.choice("abcdefghijé") for _ in range(r.randrange(2, 8))) for _ in range(n))
    item, brief = words(40), words(40)[:79]
    n = len(item)
    texts = {
        "whole": (item, 0), "no end": (item[:n * 3 // 4], 1), "no start": (item[n // 4 + 1:], 3), "middle": (item[n // 8:n * 7 // 8], 2),
        "long word replaced": (item[:n // 8] + "x" * 30 + item[n // 8 + 30:], 3), "less than half": (item[:n // 2 - n // 16], None),
        "half of a brief text": (brief[:40], None), "brief": (brief, 0), "clean": (words(40), None),
    }
    docs = spark.createDataFrame([(k, f"{words(9)}. {t}. {words(9)}") for k, (t, _) in texts.items()], "doc_id string, text string")
    benchmark = spark.createDataFrame([(1, item), (2, brief)], "item_id long, text string")
    found = find_leaks(docs, benchmark).collect()
    assert len(found) == len({x.id for x in found})
    got = {x.id: x.part for x in found}
    # A text without its end or its start holds two of the halves; either may be reported.
    assert set(got) == {k for k, (_, part) in texts.items() if part is not None}
    assert {k: got[k] for k in ("whole", "brief", "middle", "long word replaced")} == {"whole": 0, "brief": 0, "middle": 2, "long word replaced": 3}
    assert got["no end"] in (1, 2) and got["no start"] in (2, 3)


def test_pipeline_drops_copies_from_four_fifths(spark):
    words = [f"w{k}" for k in range(104)]  # 100 shingles; each changed word replaces five
    changed = lambda *places: " ".join("new" if k in places else w for k, w in enumerate(words))
    docs = spark.createDataFrame([(1, changed()), (2, changed(20, 60)), (3, changed(10, 40, 70))], "doc_id long, text string")
    # 90 of 110 shingles are shared by 1 and 2, 85 of 115 by 1 and 3.
    assert sorted(r.doc_id for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()) == [1, 3]


def test_pipeline_drops_leaking_rows_only(spark, tmp_path):
    r = random.Random(7)
    words = lambda n: " ".join("".join(r.choice("abcdefghij") for _ in range(r.randrange(2, 8))) for _ in range(n))
    item, clean = words(40), words(60)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, clean), (None, words(9) + " " + item), (1, item), (2, clean), (3, None), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("leaked", F.lit("clash")).withColumn("key", F.lit(1)).withColumn("row", F.lit(2))
    kept = corpus_pipeline.without_benchmarks(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(((x.doc_id, x.text) for x in kept.collect()), key=str) == sorted([(None, clean), (2, clean), (3, None), (3, "")], key=str)


def test_repeats_are_cut_at_whole_characters(spark):
    r = random.Random(8)
    words = lambda n: "".join(r.choice("äöüß€\ufffd𝄞") for _ in range(n))
    shared = "\u00e4" + words(300) + "\u00e4"
    # The passages begin and end with other characters that share a byte with the first and last one of `shared`.
    own = [words(20) + "\u00e4" + shared[1:-1] + "\u00e5" + words(20), words(20) + "\u0124" + shared[1:-1] + "\u00e6" + words(20)]
    docs = spark.createDataFrame([(1, own[0]), (2, own[1]), (3, "\ufffd alone"), (4, None), (5, "")], "doc_id long, text string")
    got = {x.doc_id: x.text for x in suffix_dedup.without_repeated_bytes(docs).collect()}
    assert got[3] == "\ufffd alone" and not got[4] and got[5] == ""
    for k in (0, 1):
        assert got[k + 1].startswith(own[k][:20]) and got[k + 1].endswith(own[k][-20:]) and len(got[k + 1]) <= 42


def test_pipeline_cuts_repeated_passages_of_over_50_words(spark):
    r = random.Random(9)
    words = lambda n: " ".join("".join(r.choice("abcdefghijklmn") for _ in range(5)) for _ in range(n))
    own, passage, shorter = [words(20) for _ in range(6)], words(51), words(50)
    assert len(passage) < suffix_dedup.WINDOW
    rows = [(1, f"{own[0]}\n{passage}\n{own[1]}"), (2, f"{own[2]} é {passage.replace(' ', '  ', 3)}"), (3, f"{shorter} {own[3]}"),
            (4, f"{own[4]} {shorter}"), (5, f"\n{passage}\n"), (6, None), (7, own[5])]
    docs = spark.createDataFrame([(k, t, len(t or "")) for k, t in rows], "doc_id long, text string, n_chars int")
    got = {x.doc_id: (x.text, x.n_chars) for x in corpus_pipeline.without_repeats(spark, docs, "").collect()}
    texts = {1: f"{own[0]}\n\n{own[1]}", 2: f"{own[2]} é ", 3: rows[2][1], 4: rows[3][1], 7: own[5]}
    assert got == {k: (t, len(t)) for k, t in texts.items()}


def test_rules_need_a_fixed_number_of_harmful_pages(spark):
    # Made-up pages: "few" is on 19 harmful ones and "some" on 20, among very many others.
    rows = [(["few"], True)] * 19 + [(["some"], True)] * 20 + [([f"t{k % 50}"], False) for k in range(20_000)]
    found = url_filter.mine_rules(spark.createDataFrame(rows, "tokens array<string>, harmful boolean"))
    assert [x.tokens for x in found.collect()] == [["some"]]


def test_training_reads_whole_texts(spark):
    # Made-up texts that open with a long foreign passage.
    foreign = "die und der das nicht mit " * 200
    rows = [(k, foreign + "the and of with that this " * 900, "en") for k in range(20)] + [(100 + k, foreign + "die und der das nicht mit " * 900, "de") for k in range(20)]
    machines = language_id.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "this and that with the"), (2, "nicht mit der und das")], "doc_id long, text string")
    assert {x.doc_id: x.lang_pred for x in language_id.identify(asked, machines).collect()} == {1: "en", 2: "de"}


@pytest.mark.parametrize("odd", [False, True])
def test_pipeline(spark, tmp_path, odd):
    docs = spark.read.parquet(os.path.join(DATA, "sf0.001", "documents.parquet"))
    if odd:  # repeated rows, and rows with nulls in every column
        empty = spark.createDataFrame([(None,) * 5, (5, None, None, None, None), (None, "the of and to", None, None, None)], docs.schema)
        docs = docs.unionByName(docs.limit(20)).unionByName(empty)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.read.parquet(os.path.join(DATA, "sf0.001", "benchmark.parquet")).write.parquet(str(tmp_path / "benchmark.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    kept = packed.where("piece = 0")
    assert 0.5 * docs.count() < kept.count() <= docs.select("doc_id").distinct().count() + 1
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").isEmpty()
