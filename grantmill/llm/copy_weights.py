"""Down-weight duplicates so that each group counts as one text in statistics, regardless of its row count.

Exact duplicates split their text's weight equally. Near-duplicates are counted without generating pairs: each distinct
text has a MinHash signature and weight 1/n, for the largest n such that half its hashes each occur in n or more texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantmill.llm.arrays import mix, sizes_to_offsets
from grantmill.llm.runtime import low_disk_usage, text_udf
from grantmill.llm.words import Words
from grantmill.operators.skew import salted_join
from grantmill.scratch import discard, materialize, materialize_and_count

_SHINGLE_WORDS = 5
_MIN_HASHES = 8
# Broadcast up to this many weights to avoid shuffling the texts. Larger tables use a shuffle join.
_MAX_BROADCAST_WEIGHTS = 2_000_000


def fingerprint() -> Column:
    """Hash `lang` and `text` to identify exact duplicates. A null text is treated as empty."""
    return F.xxhash64("lang", F.coalesce("text", F.lit(""))).alias("fingerprint")


def copy_weights(documents: DataFrame) -> DataFrame:
    """Return a materialized table of the per-row `weight` for each `fingerprint` with duplicates in its `lang`."""
    spark = documents.sparkSession
    signature = text_udf(spark, _min_hashes, "array<long>")("text").alias("marks")
    with low_disk_usage(spark):
        signatures = documents.select(fingerprint(), "lang", signature)
        texts = materialize(
            signatures.groupBy("fingerprint", "lang", "marks").agg(
                F.count("*").alias("copies")
            )
        )
        text_hashes = texts.select(
            "fingerprint", "copies", "lang", F.explode_outer("marks").alias("mark")
        )
        hash_counts = (
            text_hashes.filter("mark IS NOT NULL")
            .groupBy("lang", "mark")
            .agg(F.count("*").alias("holders"))
        )
        shared_hashes = materialize(hash_counts.filter("holders > 1"))
        doc_frequencies = F.sort_array(F.collect_list("holders"), asc=False)
        n_similar = F.coalesce(F.get(doc_frequencies, _MIN_HASHES // 2 - 1), F.lit(1))
        weights, n_weights = materialize_and_count(
            salted_join(text_hashes, shared_hashes, ["lang", "mark"], "left")
            .filter("copies > 1 OR holders > 1")
            .groupBy("fingerprint")
            .agg((1 / F.max("copies") / n_similar).alias("weight"))
            .filter("weight < 1")
        )
    discard(texts)
    discard(shared_hashes)
    return F.broadcast(weights) if n_weights <= _MAX_BROADCAST_WEIGHTS else weights


def with_weight(df: DataFrame, weights: DataFrame) -> DataFrame:
    """Add a `weight` column by joining on `fingerprint`, defaulting to 1 for texts without duplicates."""
    return salted_join(df, weights, ["fingerprint"], "left").fillna({"weight": 1.0})


def _min_hashes(texts: pa.Array) -> pa.Array:
    """Compute the MinHash signature of each text. A text shorter than one shingle gets an empty signature."""
    shingles, _, counts = Words.of(texts).windows(_SHINGLE_WORDS)
    starts = sizes_to_offsets(counts)[:-1][counts > 0]
    multipliers = mix(np.arange(_MIN_HASHES, dtype=np.uint64)) | np.uint64(1)
    signatures = np.column_stack(
        [
            np.minimum.reduceat(shingles * multiplier, starts)
            for multiplier in multipliers
        ]
    )
    offsets = sizes_to_offsets(_MIN_HASHES * (counts > 0)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, signatures.ravel().view(np.int64))
