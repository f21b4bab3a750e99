"""The text operators over the tables of one folder, one function per query."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ossmill.config import DEFAULT_AS_OF
from ossmill.llm import (
    decontaminate,
    language_id,
    language_model,
    near_duplicates,
    packing,
    passage_dedup,
    quality_rules,
    suffix_dedup,
    token_alignment,
    token_files,
    url_filter,
    web_archive,
)
from ossmill.sources.tables import read_source


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is byte strings that occur elsewhere, and a checksum of the rest."""
    return suffix_dedup.removal_report(read_source(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, with a fifth of them held out of training."""
    return language_id.held_out_predictions(read_source(spark, data_dir, "documents"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return url_filter.judge(read_source(spark, data_dir, "pages"), read_source(spark, data_dir, "labels"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that contain a benchmark text, with its place and the edits between them."""
    found = decontaminate.find_leaks(read_source(spark, data_dir, "documents"), read_source(spark, data_dir, "benchmark"))
    return found.withColumnsRenamed({"id": "doc_id", "item": "item_id"})


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates.near_duplicate_groups(read_source(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document belong to passages that occur elsewhere, and a checksum of the rest."""
    return passage_dedup.removal_report(read_source(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in training sequences of 1024 tokens."""
    return packing.pack(read_source(spark, data_dir, "documents"), _tokenizer())


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document, and whether to keep it."""
    return quality_rules.judge(read_source(spark, data_dir, "documents"))


def token_file_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and report what the files hold."""
    return token_files.token_digest(read_source(spark, data_dir, "documents"), _tokenizer())


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log probability of every document under the byte model and a word unigram model."""
    return language_model.score_texts(read_source(spark, data_dir, "documents"))


def token_alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level BPE and of a SentencePiece model line up in every document."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_alignment.alignment_report(read_source(spark, data_dir, "documents"), _tokenizer(), pieces)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, look them up in the capture index and report what the records hold."""
    return web_archive.archive_report(read_source(spark, data_dir, "pages"), f"{DEFAULT_AS_OF:%Y-%m-%dT%H:%M:%SZ}")


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
