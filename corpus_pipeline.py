"""From raw documents to training tokens: filter by quality, remove near duplicates, mix the sources, encode.

Each stage takes the session, what the stage before it kept, and the data folder. All but the last return the columns
that they were given. Every stage accepts nulls in any column, empty and long texts, repeated rows and an empty table.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantmill.llm.jaccard_join import JaccardJoin
from grantmill.llm.merge_dropout import encode_documents
from grantmill.llm.mixing import mix_sources
from grantmill.llm.pieces import Vocabulary
from grantmill.llm.quality import evaluate_quality
from grantmill.llm.tables import read_corpus_table
from grantmill.scratch import new_path, short_lived_tables
from grantmill.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short or repetitive, and those outside their language's perplexity bands."""
    quality_df = evaluate_quality(
        _select_with_document_struct(docs, "text", "lang"), ["document"]
    )
    return quality_df.filter("kept").select("document.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest ID per group. Rows without words are kept."""
    return JaccardJoin().representatives(docs)


def mix_by_temperature(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources at the same total token count by upsampling small sources and downsampling large ones.

    Rows with a null source are treated as a separate source.
    """
    return mix_sources(docs, describe=False)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text into `token_ids`, retaining `doc_id`, `lang` and `source`. Null text yields null `token_ids`.

    Copies of a repeated document are indexed by the `reading` column, and each copy is segmented independently.
    """
    doc_counts_df = docs.groupBy("doc_id", "lang", "source", "text").count()
    copies_df = doc_counts_df.withColumn(
        "reading", F.explode(F.sequence(F.lit(0), F.col("count") - 1))
    ).drop("count")
    return encode_documents(copies_df, Vocabulary.load(), keys=("doc_id", "reading"))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("jaccard_join", remove_near_duplicates),
    ("temperature_mix", mix_by_temperature),
    ("piece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result to shared storage for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        stage_path = new_path(spark, stage_name)
        with short_lived_tables(spark):
            result_df = stage(spark, docs, sf_dir)
            result_df.write.parquet(stage_path)
        docs = spark.read.schema(result_df.schema).parquet(stage_path)
    return docs


def _select_with_document_struct(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select the required columns along with the full row as a `document` struct.

    Nesting the row prevents name collisions with columns added by a downstream operator.
    """
    return docs.select(F.struct("*").alias("document"), *required_cols)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
