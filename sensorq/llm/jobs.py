"""The operators applied to a folder of tables: functions of (spark, folder)."""

from pyspark.sql import DataFrame, SparkSession

from sensorq.llm import (
    bpe,
    collocations,
    contamination,
    mixing,
    neighbours,
    pivots,
    quality,
    ranking,
    repeats,
    secrets,
    simhash,
    toxicity,
    warc,
)
from sensorq.llm.tables import columns_of


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts per kind, a digest of the base kinds, all spans."""
    return secrets.secret_report(columns_of(spark, root, "documents", "doc_id", "text"))


def cut_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that repeat in the corpus."""
    return repeats.repeat_report(columns_of(spark, root, "documents", "doc_id", "text"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of embeddings of one label with a cosine of 0.98 or more."""
    return pivots.near_duplicates(columns_of(spark, root, "embeddings", "vec_id", "embedding", "label"))


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document by a model trained on the labelled ones."""
    docs = columns_of(spark, root, "documents", "doc_id", "text")
    return toxicity.toxicity_report(docs, columns_of(spark, root, "labels", "doc_id", "toxic"))


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from each document."""
    return mixing.mixed_sizes(columns_of(spark, root, "documents", "doc_id", "source", "text"))


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document by a model trained on the labelled ones."""
    docs = columns_of(spark, root, "documents", "doc_id", "text")
    return quality.quality_report(docs, columns_of(spark, root, "labels", "doc_id", "quality"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and group of near duplicates of every document."""
    return simhash.near_duplicates(columns_of(spark, root, "documents", "doc_id", "text"))


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the token ids and the decoded text of every document."""
    docs = columns_of(spark, root, "documents", "doc_id", "text")
    return bpe.token_digests(docs, bpe.tokenizer_definition())


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to a web archive and read back through its capture index."""
    return warc.archived_pages(columns_of(spark, root, "pages", "page_id", "url", "html"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding by inner product."""
    return neighbours.nearest(columns_of(spark, root, "embeddings", "vec_id", "embedding"))


def rank_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 10 best documents for every benchmark item by their terms."""
    docs = columns_of(spark, root, "documents", "doc_id", "text")
    return ranking.ranked(docs, columns_of(spark, root, "benchmark", "item_id", "text"))


def mine_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(columns_of(spark, root, "documents", "lang", "text"))


def find_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that stand in passages of benchmark items."""
    docs = columns_of(spark, root, "documents", "doc_id", "text")
    return contamination.contamination_report(docs, columns_of(spark, root, "benchmark", "item_id", "text"))
