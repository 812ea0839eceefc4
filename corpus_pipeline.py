"""From raw documents to training shards: the stages of the corpus pipeline, in order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import decontamination, mixing, near_duplicates, quality_rules, sharding
from postpulse.session import new_work_dir


READ = ("doc_id", "text")


def set_aside(docs: DataFrame) -> DataFrame:
    """The documents with all columns but id and text packed away, so that no operator's own columns replace them."""
    others = [name for name in docs.columns if name not in READ]
    return docs.select(*READ, F.struct(F.lit(True).alias("packed"), *others).alias("_others"))


def original_columns(docs: DataFrame) -> list[Column]:
    """The columns of ``docs``, taken from a result on its packed form."""
    return [F.col(name) if name in READ else F.col("_others")[name].alias(name) for name in docs.columns]


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the learned quality rules reject."""
    rules = quality_rules.learn_rules(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return quality_rules.apply_rules(set_aside(docs), rules).where("kept").select(*original_columns(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.one_of_each_group(docs).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold benchmark items."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return decontamination.without_leaks(docs, benchmark).select(*docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each document as often as its source's target asks for."""
    return mixing.mixed_documents(docs)


def sort_into_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the documents in 16 shards of nearly equal bytes."""
    placed = sharding.histogram_sort(sharding.with_sort_key(set_aside(docs)))
    return placed.select(*original_columns(docs), "shard", "slot")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_to_targets),
    ("sharding", sort_into_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is stored and read again by the next."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        location = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(location)
        docs = spark.read.parquet(location)
    return docs
