"""Runnable jobs: each applies one training-data operator to a whole table of a tables folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import (
    decontamination,
    language,
    mixing,
    near_duplicates,
    quality_rules,
    sharding,
    surrogates,
    token_files,
    toxicity,
    warc,
)
from postpulse.llm.texts import word_count
from postpulse.session import checkpoint_dir, new_work_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    checkpoint_dir(spark)  # the operators store what they read more than once
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, from the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def tokenized_documents(spark: SparkSession, tables_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Write every document's token ids and report place, length and checksum from the files."""
    vocabulary_file = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    location = new_work_dir(spark, "tokens")
    token_files.write_tokens(_table(spark, tables_dir, "documents"), location, vocabulary_file)
    return token_files.token_checksums(spark, location)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity; a fifth of the documents is never learned from."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _table(spark, tables_dir, "labels")
    grammar = toxicity.learn_grammar(docs, labels.where(_fold(5) != 0))
    scored = toxicity.score_toxicity(docs, grammar)
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every document and whether the learned quality rules keep it."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    rules = quality_rules.learn_rules(docs, _table(spark, tables_dir, "labels"))
    return quality_rules.apply_rules(docs, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "rule",
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document, next to its source's size and target."""
    docs = _table(spark, tables_dir, "documents")
    mixed = mixing.mix_sources(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def surrogate_documents(spark: SparkSession, tables_dir: str, key: str = "rotate-this-key") -> DataFrame:
    """Every document with its personal data replaced by surrogates."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, key)


def shard_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document among 16 shards of nearly equal bytes."""
    keyed = sharding.with_sort_key(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return sharding.histogram_sort(keyed.drop("text")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates.near_duplicate_components(_table(spark, tables_dir, "documents"))


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a third of the documents is never learned from."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language.learn_languages(docs.where(_fold(3) != 1))
    identified = language.identify(docs.drop("lang"), model)
    return identified.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score", "accepted")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold benchmark items, with the items."""
    return decontamination.find_leaks(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as web archives and report each page's record as read back from them."""
    location = new_work_dir(spark, "archives")
    warc.write_archives(_table(spark, tables_dir, "pages"), location)
    page = lambda record_id: F.expr(f"try_cast(regexp_extract({record_id}, '^<urn:page:(-?[0-9]+)>$', 1) as bigint)")
    return warc.read_archives(spark, location, payloads=False).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        F.col("warc_type").alias("record_type"),
        page("refers_to").alias("refers_to"),
    )
