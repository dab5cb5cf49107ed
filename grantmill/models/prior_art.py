"""Prior art search using cosine similarity between TF-IDF vectors of patent titles and abstracts.

The search is exact at any scale (see `cosine_search`). Patents with the same bag of words and grant date are
deduplicated for the search and share its results, regardless of the number of duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantmill.functions.text import words
from grantmill.models.cosine_search import best_earlier_matches
from grantmill.models.cosine_tiles import IdfWeights
from grantmill.operators.dedupe import top_per_key
from grantmill.operators.ordered import with_row_index
from grantmill.operators.releases import dated_patents
from grantmill.operators.skew import salted_join
from grantmill.scratch import materialize, materialize_and_count
from grantmill.session import shuffle_partitions

# Small enough for a task to aggregate term frequencies without spilling.
_TEXTS_PER_TASK = 25_000


def find_prior_art(
    releases_df: DataFrame, threshold: float = 0.7, top_k: int = 3
) -> DataFrame:
    """Return each dated patent's `top_k` most similar strictly earlier patents with similarity >= `threshold`."""
    bag_of_words = F.array_join(
        F.sort_array(words("patent_title", "patent_abstract")), " "
    ).alias("bag")
    text_hash = F.substring(F.unhex(F.sha2("bag", 256)), 1, 16)
    patents_df, num_patents = materialize_and_count(
        dated_patents(releases_df, bag_of_words).withColumn("text", text_hash)
    )

    # Patents with the same text and date have the same matches, and only the first `top_k` can be returned as a match.
    patent_keys_df = patents_df.select("patent_number", "grant_date", "text")
    candidates_df = materialize(
        top_per_key(
            patent_keys_df, ["text", "grant_date"], ["patent_number"], top_k, "copy"
        )
    )

    texts_df = patents_df.filter("bag != ''").select("text", "bag")
    vocabulary_df = _build_vocabulary(texts_df, num_patents)
    encoded_df = candidates_df.join(
        _encode_texts(texts_df, vocabulary_df, num_patents), "text"
    ).drop("text", "copy")
    matches_df = best_earlier_matches(
        materialize(encoded_df), _build_idf_lookup(vocabulary_df), threshold, top_k
    )
    text_matches_df = (
        candidates_df.filter("copy = 1")
        .join(matches_df, "patent_number")
        .drop("patent_number")
    )
    return salted_join(patent_keys_df, text_matches_df, ["text", "grant_date"]).select(
        "patent_number", "prior_number", "similarity"
    )


def _build_vocabulary(texts_df: DataFrame, num_patents: int) -> DataFrame:
    """Return each hashed `word` with a positive `idf`, its document frequency (`count`) and its term ID (`number`).

    Term IDs are assigned in descending order of document frequency.
    """
    terms_df = texts_df.select(
        F.explode(F.array_distinct(F.split("bag", " "))).alias("word")
    )
    doc_freq_df = terms_df.groupBy(F.xxhash64("word").alias("word")).count()
    weighted_df = doc_freq_df.withColumn(
        "idf", F.log(num_patents / F.col("count"))
    ).filter("idf > 0")
    indexed_df = with_row_index(weighted_df, [], ["idf", "word"], "number")
    return materialize(indexed_df.withColumn("number", F.col("number").cast("int")))


def _build_idf_lookup(vocabulary_df: DataFrame) -> IdfWeights:
    """Build an IDF lookup with one entry per distinct document frequency: at most sqrt(2n) entries for n tokens."""
    idf_ranges = (
        vocabulary_df.groupBy("idf")
        .agg(F.min("number").cast("long").alias("first"))
        .toArrow()
        .sort_by("first")
    )
    return IdfWeights(idf_ranges["first"].to_numpy(), idf_ranges["idf"].to_numpy())


def _encode_texts(
    texts_df: DataFrame, vocabulary_df: DataFrame, num_patents: int
) -> DataFrame:
    """Encode each distinct `text` that has a vocabulary term shared by multiple patents.

    `words` holds the shared term IDs in descending order. `norm` is the L2 norm of the full TF-IDF vector.
    """
    num_partitions = max(
        shuffle_partitions(texts_df.sparkSession), num_patents // _TEXTS_PER_TASK
    )
    tokens_df = (
        texts_df.distinct()
        .repartition(num_partitions, "text")
        .select("text", F.explode(F.split("bag", " ")).alias("word"))
    )
    term_freq_df = tokens_df.groupBy("text", F.xxhash64("word").alias("word")).agg(
        F.count("*").cast("int").alias("uses")
    )
    shared_term_ids = F.when(
        F.col("count") > 1, F.array_repeat("number", F.col("uses"))
    )
    token_hashes_df = texts_df.select(
        F.explode(F.split("bag", " ")).alias("word")
    ).select(F.xxhash64("word").alias("word"))
    encoded_df = (
        salted_join(term_freq_df, vocabulary_df, ["word"], heavy=token_hashes_df)
        .groupBy("text")
        .agg(
            F.sort_array(F.flatten(F.collect_list(shared_term_ids)), asc=False).alias(
                "words"
            ),
            F.expr("sqrt(sum(pow(uses * idf, 2))) AS norm"),
        )
    )
    return encoded_df.filter(F.size("words") > 0)
