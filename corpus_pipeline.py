"""From raw documents to packed training sequences.

Each stage gets what the one before it kept, written as Parquet and read again,
so a run that loses executors repeats at most the stage it is in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlytics.llm import near_duplicates, packing, passages, repetition, surrogates
from chartlytics.llm.queries import tokenizer_file
from chartlytics.session import work_path
from chartlytics.sources.tables import table_path


def _measured(docs: DataFrame, like: DataFrame) -> DataFrame:
    """The columns of `like`, with n_chars brought up to date where it is one of them."""
    if "n_chars" in like.columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(like.schema["n_chars"].dataType))
    return docs.select(*like.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return repetition.quality_report(docs).where("kept").select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of each group of near copies."""
    return near_duplicates.group_near_duplicates(docs).where("kept").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that an earlier one holds."""
    return _measured(passages.remove_repeated_passages(docs), docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and secrets replaced by made-up values."""
    return _measured(surrogates.replace_personal_data(docs, surrogates.session_key(spark)), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each document's tokens in training sequences of 4,096."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), capacity=4096, end_id=2)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under `sf_dir`; each result is stored in the shared checkpoint folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = work_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
