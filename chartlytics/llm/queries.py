"""Each operation applied to a whole stored table, with the parameters used in production.

Long texts and token lists are given as digests, so that results stay small
enough to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlytics.llm import (
    lattice_duplicates,
    near_duplicates,
    packing,
    passages,
    repetition,
    sharding,
    small_world,
    surrogates,
    token_codec,
    token_counts,
    toxicity,
    word_runs,
)
from chartlytics.sources.tables import table_path


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in `folder`, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "documents")).select(*columns)


def _words_joined(text: str) -> Column:
    """The words of a text joined by single spaces."""
    return F.btrim(F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", " "))


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The group of nearly equal vectors that each embedding belongs to, and how many it is linked to."""
    grouped = lattice_duplicates.group_similar_vectors(spark.read.parquet(table_path(root, "embeddings")))
    return grouped.select("vec_id", "n_links", "component_id", "kept")


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document and the bytes they decode to, as digests."""
    docs = _documents(spark, root, "doc_id", "text")
    coded = token_codec.encode_and_decode(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def documents_with_surrogates(spark: SparkSession, root: str, key: str | None = None) -> DataFrame:
    """Every document with personal data and secrets replaced, and how many values were."""
    return surrogates.replace_personal_data(_documents(spark, root, "doc_id", "text"), key or surrogates.session_key(spark))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document an earlier one also holds, and a digest of those that stay."""
    kept = passages.remove_repeated_passages(_documents(spark, root, "doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(_words_joined("text"), 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document in 16 shards of nearly equal bytes."""
    placed = sharding.shard_by_bytes(_documents(spark, root, "doc_id", "text"), shards=16)
    return placed.select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_toxicity(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """A toxicity score for every document, learned without the quarter of the ids that is held out."""
    docs = _documents(spark, root, "doc_id", "text")
    labels = spark.read.parquet(table_path(root, "labels")).select("doc_id", "toxic")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = toxicity.learn_toxicity(docs, labels.where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every tokenized document lies in sequences of 4,096 tokens."""
    docs = _documents(spark, root, "doc_id", "text")
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), capacity=4096, end_id=2)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to, and whether it stands for the group."""
    grouped = near_duplicates.group_near_duplicates(_documents(spark, root, "doc_id", "text"))
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def document_token_counts(spark: SparkSession, root: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of `limit` tokens."""
    docs = _documents(spark, root, "doc_id", "text")
    counted = token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json"))
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of every document and whether the rules keep it."""
    return repetition.quality_report(_documents(spark, root, "doc_id", "text")).drop("text")


def nearest_embeddings(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The `k` embeddings nearest to every twentieth one by inner product."""
    vectors = spark.read.parquet(table_path(root, "embeddings")).select("vec_id", "embedding")
    found = small_world.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k)
    return found.select("query_id", "rank", "vec_id", "score")


def periodic_runs(docs: DataFrame) -> DataFrame:
    """How often each document repeats itself word for word, its most repeated run, and digests of all runs and of what they leave."""
    found = word_runs.collapse_runs(docs.select("doc_id", "text"))

    def more_repeated(a: Column, b: Column) -> Column:
        # Equal ratios keep the earlier run; runs are sorted by start, then period.
        return F.when(a.isNull() | (b["length"] * a["period"] > a["length"] * b["period"]), b).otherwise(a)

    most = F.aggregate("runs", F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>"), more_repeated)
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    return found.withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "most.*",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
