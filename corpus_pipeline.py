"""A training corpus from stored documents, in five stages.

Junk is dropped, near-duplicates are reduced to one document each, secrets are masked,
the sources are brought to their weights, and the texts become token ids.  Each stage
works on all documents that the one before kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import byte_bpe, jobs, mixing, quality, secret_tags, simhash
from shelfwise.session import new_work_dir
from shelfwise.sources.tables import read_table


def drop_junk(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the stored labels."""
    return quality.keep_good(docs, quality.train(docs, read_table(spark, base_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, their secrets replaced by a mark and their length brought up to date."""
    masked = secret_tags.without_secrets(docs, secret_tags.train(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def balance_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents repeated or left out at random so that small sources weigh more."""
    return mixing.mix(docs, mixing.even_weights(docs))


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The token ids of each document."""
    return byte_bpe.encode(docs, byte_bpe.read_vocabulary(jobs.vocabulary_path()))


STAGES = [
    ("drop junk", drop_junk),
    ("drop near-duplicates", drop_near_duplicates),
    ("mask secrets", mask_secrets),
    ("balance sources", balance_sources),
    ("encode", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``base_dir``; each stage's result is stored."""
    docs = read_table(spark, base_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
