"""A corpus cleaned, mixed and encoded for training, stage by stage.

Each stage takes (spark, docs, sf_dir): the documents its predecessor kept and
the folder of tables, where the toxicity stage finds its labels. All but the
last return the columns of the documents table; run() writes each result as
Parquet and reads it back before the next stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorq.llm import bpe, mixing, secrets, simhash, toxicity
from sensorq.llm.tables import columns_of, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    labelled = columns_of(spark, sf_dir, "documents", "doc_id", "text")
    model = toxicity.trained(labelled, columns_of(spark, sf_dir, "labels", "doc_id", "toxic"))
    return docs.where(toxicity.toxicity_score(F.col("text"), model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are at most 4 bits apart."""
    return simhash.first_of_groups(docs, shingle=4, radius=4)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked."""
    return _with_length(secrets.without_secrets(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's target takes them."""
    return _with_length(mixing.mixed_documents(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id and source with the token ids of each document and their decoded text."""
    coded = bpe.with_tokens(docs.select("doc_id", "source", "text"), bpe.tokenizer_definition())
    return coded.select("doc_id", "source", "tokens.*")


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
