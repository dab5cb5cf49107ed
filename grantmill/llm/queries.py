"""Queries that run the corpus operators on the tables in a data directory, using production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantmill.llm.jaccard_join import JaccardJoin
from grantmill.llm.licenses import scan_licenses
from grantmill.llm.merge_dropout import encode_documents
from grantmill.llm.mixing import mix_sources
from grantmill.llm.pieces import Vocabulary
from grantmill.llm.quality import evaluate_quality
from grantmill.llm.style_tree import main_texts
from grantmill.llm.tables import read_corpus_table
from grantmill.llm.token_counts import with_token_counts
from grantmill.llm.vector_search import TopKSearch, quantised
from grantmill.llm.warc import archive_index, read_archives, write_archives
from grantmill.scratch import new_path


def warc_round_trip(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, deduplicating large payloads, then read them back and index the records.

    Unreadable byte ranges are logged to `_quarantine` in the archive directory.
    """
    folder = folder or new_path(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), folder)
    pages, unreadable_ranges = archive_index(read_archives(spark, folder))
    unreadable_ranges.write.parquet(f"{folder}/_quarantine")
    return pages


def token_counts(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Count the pre-tokens and tokens of every document, to size a training run."""
    with_counts = with_token_counts(
        read_corpus_table(spark, data_dir, "documents"), Vocabulary.load(model_file)
    )
    return with_counts.select("doc_id", "source", "lang", "n_pre_tokens", "n_tokens")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses mentioned or quoted in its text."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def nearest_vectors(
    spark: SparkSession, data_dir: str, query_every: int = 100
) -> DataFrame:
    """Find the top 10 neighbours by inner product for each embedding whose id is a multiple of `query_every`.

    Vectors are quantised to integers first, so scores and ties are reproducible across machines.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.withColumn("embedding", quantised("embedding", 1_024))
    return TopKSearch().search(
        vectors.filter(F.col("vec_id") % query_every == 0), vectors
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents linked by a Jaccard similarity of at least 0.8 on five-word shingles."""
    return JaccardJoin().components(read_corpus_table(spark, data_dir, "documents"))


def perplexity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document passes the base rules and falls within its language's perplexity bands."""
    return evaluate_quality(read_corpus_table(spark, data_dir, "documents"), ["doc_id"])


def piece_encoding(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Encode each document with BPE-dropout and flag whether its token ids decode back to the original text."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_documents(documents, Vocabulary.load(model_file))


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample documents to rebalance the sources, using the corpus's total token count as the budget."""
    return mix_sources(read_corpus_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page, removing site boilerplate."""
    return main_texts(read_corpus_table(spark, data_dir, "pages"))
