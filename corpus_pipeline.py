"""Turn a table of web documents into token ids for training, in five stages.

Each stage takes the documents that the one before it kept. Texts of poor
quality go, near copies are reduced to one document, texts that hold benchmark
items go, personal data is replaced, and what is left is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapline.llm import bpe, quality
from lapline.llm.contamination import benchmark_passages
from lapline.llm.personal_data import redact, with_spans
from lapline.llm.queries import vocabulary
from lapline.llm.similar_sets import similar_components
from lapline.session import work_dir

#: Least quality score of a document that stays.
KEEP_FROM = 0.3


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality model, trained on the labels table, rejects."""
    model = quality.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality.quality_score(F.col("text"), model) >= KEEP_FROM)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near copies keep the one with the smallest id; documents without an id stay."""
    copies = similar_components(docs).where("component_id < doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def leave_out_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return docs.where(F.size(benchmark_passages(F.col("text"), items)) == 0)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of each piece of personal data in its place."""
    cleaned = with_spans(docs).withColumn("text", redact(F.col("text"), F.col("spans")))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document and the text that they decode to."""
    path = vocabulary("word_bpe_49k.json")
    encoded = docs.select("doc_id", "lang", "source", bpe.encode(F.col("text"), path).alias("token_ids"))
    return encoded.withColumn("decoded", bpe.decode(F.col("token_ids"), path))


STAGES = [
    ("quality", keep_good_texts),
    ("near copies", keep_one_of_each),
    ("benchmarks", leave_out_benchmarks),
    ("personal data", replace_personal_data),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each one's result is written to the shared folder and read again."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
