"""Corpus jobs over a folder of tables: one function of (session, folder) for each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapline.llm import bpe, quality, secret_scan, token_store
from lapline.llm.contamination import benchmark_passages
from lapline.llm.nearest import top_matches
from lapline.llm.personal_data import FORMS, with_spans
from lapline.llm.secret_scan import find_secrets
from lapline.llm.sharding import shard_documents
from lapline.llm.similar_sets import similar_components
from lapline.llm.token_counts import token_count
from lapline.session import work_dir


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that the variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _written(spans: Column) -> Column:
    """Spans as text: kind, start and end of each."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_token_counts(spark: SparkSession, sf_dir: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), vocabulary("word_bpe_49k.json")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    path = vocabulary("word_bpe_49k.json")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    encoded = docs.select("doc_id", bpe.encode(F.col("text"), path).alias("ids"))
    decoded = encoded.withColumn("decoded", bpe.decode(F.col("ids"), path))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every document's token ids, each document closed by id 2, and read position, length and checksum back."""
    path = work_dir(spark, "token-store")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    token_store.write_tokens(docs, path, vocabulary("byte_bpe_50k.json"), end_id=2, shards=shards)
    return token_store.read_documents(spark.read.parquet(path))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in one of 16 shards of near equal bytes."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return shard_documents(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_quality(spark: SparkSession, sf_dir: str, keep_from: float = 0.3) -> DataFrame:
    """Quality score of every document; a fifth of the labels, by a checksum of the id, is held out of the training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = quality.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= keep_from).cast("int"))


def embedding_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches, by integer inner product, of every 50th vector among all others."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return top_matches(vectors, F.col("vec_id") % 50 == 0)


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what its form shows, and all spans as text."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = with_spans(docs).drop("text")
    by_form = F.filter("spans", lambda s: s["by_form"])
    count = lambda kind: F.size(F.filter(by_form, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, FORMS), F.sha2(_written(by_form), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts and a digest of what its form shows, and all spans as text."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    by_form = F.filter("spans", lambda s: s["kind"] != secret_scan.RANDOM)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_secrets(docs).select("doc_id", *map(count, secret_scan.FORMS), F.sha2(_written(by_form), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each benchmark item that a document holds, with the most similar passage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = docs.select("doc_id", benchmark_passages(F.col("text"), items).alias("passages"))
    return found.select("doc_id", F.inline("passages"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its number of shingles and the component of near copies that it belongs to."""
    return similar_components(spark.read.parquet(f"{sf_dir}/documents.parquet"))
