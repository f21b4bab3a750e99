"""From raw documents to packed training sequences, one operator per stage.

Every stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read again for the next one. All but the last return
the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ossmill.config import new_run_dir
from ossmill.llm import decontaminate, language_id, near_duplicates, packing, suffix_dedup
from ossmill.llm.repeats import row_key
from ossmill.sources.tables import read_source

#: Least similarity of near duplicates, in hundredths.
SIMILAR = 80
#: Words of the shortest passage that is cut where it occurs more than once.
PASSAGE_WORDS = 51


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents in a known language, and fill in the language where it is missing."""
    found = language_id.identify(docs, language_id.learn(docs))
    lang = F.coalesce("lang", "lang_pred").alias("lang")
    return found.where(F.col("lang_pred") != language_id.UNKNOWN).select(*(lang if c == "lang" else c for c in docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.one_of_each_group(docs, similar=SIMILAR)


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut long strings and passages of over 50 words that occur more than once. Documents of which no word is left go."""
    cut = suffix_dedup.without_repeated_bytes(docs, words=PASSAGE_WORDS).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark text. Rows are told apart by id and text, so those without an id are, too."""
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = docs.select(whole, F.struct(*row_key("doc_id", "text")).alias("key"), F.col("text").alias("text"))
    leaks = decontaminate.find_leaks(rows, read_source(spark, data_dir, "benchmark"), id_col="key").select(F.col("id").alias("key")).distinct()
    return rows.join(leaks, "key", "left_anti").select("row.*")


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents in sequences of 1024 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated strings", without_repeats),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is kept in the shared folder."""
    folder, docs = new_run_dir(spark, "corpus"), read_source(spark, data_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
