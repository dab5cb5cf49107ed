"""Tests that top-k vector search matches brute-force scoring of all pairs."""

import math

import numpy as np
import pyarrow as pa
import pytest

from grantmill.llm import queries, statements, vector_search
from grantmill.llm.vector_search import TopKSearch, quantised, segment_statistics
from tests.llm.support import create_df_from_tuples, select, add_conflicting_columns
from tests.support import assert_rows


def test_lower_bounds_tighten_with_more_segments_and_never_exceed_distance():
    left, right = np.random.default_rng(0).normal(size=(2, 200, 64))
    bounds = [
        np.square(segment_statistics(left, n) - segment_statistics(right, n)).sum(
            axis=1
        )
        for n in (1, 4, 16, 32)
    ]
    assert (
        np.diff([*bounds, np.square(left - right).sum(axis=1)], axis=0) >= -1e-9
    ).all()


def test_prunes_most_pairs_before_exact_scoring(monkeypatch):
    vectors = np.random.default_rng(0).integers(-100, 100, size=(6_000, 16))
    table = pa.table({"vec_id": np.arange(len(vectors)), "embedding": vectors.tolist()})
    scored_counts = []
    original_pair_gains = vector_search._pair_gains

    def pair_gains_spy(query_vectors, candidate_vectors, rows, *args, **kwargs):
        scored_counts.append(len(rows) if query_vectors.dtype == np.int64 else 0)
        return original_pair_gains(
            query_vectors, candidate_vectors, rows, *args, **kwargs
        )

    monkeypatch.setattr(vector_search, "_pair_gains", pair_gains_spy)
    TopKSearch(segments=(1, 4, 8))._search_tile(table[:20], table)
    assert sum(scored_counts) < 0.2 * 20 * len(vectors)


@pytest.mark.parametrize("euclidean", [False, True])
@pytest.mark.parametrize("number", ["long", "double"])
def test_blocked_search_matches_brute_force_with_duplicates_and_ties(
    spark, euclidean, number
):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-3, 4, size=(400, 37)) * rng.integers(1, 4, size=(400, 1))
    vectors[rng.random(400) < 1 / 3] = vectors[0]
    vectors = vectors / 8 if number == "double" else vectors
    df = create_df_from_tuples(
        spark,
        list(enumerate(vectors.tolist())),
        f"vec_id long, embedding array<{number}>",
    )
    expected = []
    for query_id in range(0, 400, 20):
        costs = (
            np.square(vectors - vectors[query_id]).sum(axis=1)
            if euclidean
            else -(vectors @ vectors[query_id])
        )
        top_k = sorted(
            (cost, vec_id)
            for vec_id, cost in enumerate(costs.tolist())
            if vec_id != query_id
        )[:10]
        expected += [
            (query_id, rank, vec_id, cost if euclidean else -cost)
            for rank, (cost, vec_id) in enumerate(top_k, 1)
        ]
    search = TopKSearch(
        euclidean=euclidean, queries_per_block=8, candidates_per_block=150
    )
    assert_rows(search.search(df.filter("vec_id % 20 = 0"), df), expected)


def test_edge_case_and_duplicate_rows(spark):
    vectors = [
        (0, [1.0, -0.0001]),
        (0, [1.0, -0.0001]),
        (1, [0.5, 0.5]),
        (1, [0.5, 0.5]),
        (2, [-1.0]),
        (3, []),
        (4, [0.25, 0.0, 9.0]),
        (5, None),
        (6, [None, 1.0]),
        (7, [math.nan, 1.0]),
        (8, [1.0, -math.inf]),
        (9, [2.0**30, 2.0**30]),
        (None, [1.0, 1.0]),
    ]
    df = add_conflicting_columns(
        create_df_from_tuples(spark, vectors, "embeddings"), "row column gain rank"
    )
    df = df.withColumn("embedding", quantised("embedding", 1_024))
    assert_rows(
        TopKSearch().search(df.filter("vec_id IN (0, 5, 7)"), df),
        [
            (0, 1, 9, 1_023 * 2**40),
            (0, 2, 1, 523_776),
            (0, 3, 1, 523_776),
            (0, 4, 4, 262_144),
            (0, 5, 3, 0),
            (0, 6, 2, -1_048_576),
        ],
    )


def test_quantisation_raises_when_component_overflows_long(spark):
    with pytest.raises(Exception, match="does not fit"):
        create_df_from_tuples(spark, [(9, [1e30, 1e30])], "embeddings").select(
            quantised("embedding", 1_024)
        ).collect()


@pytest.mark.parametrize(
    ("euclidean", "vectors", "score"),
    [
        (
            False,
            [[2**40, 2**40, 1], [2**40, 1 - 2**40, 1], [-(2**40), 0, 0]],
            2**40 + 1,
        ),
        (True, [[2**62, 2**62], [2**62, 2**62 + 3], [-(2**62), 0]], 9),
        (False, [[1e200, 0.0], [2.0, 1e200], [-1e200, 0.0]], 2e200),
    ],
)
def test_large_magnitude_vectors_raise_only_when_returned_score_overflows(
    spark, euclidean, vectors, score
):
    element_type = "long" if isinstance(score, int) else "double"
    df = create_df_from_tuples(
        spark, list(enumerate(vectors)), f"vec_id long, embedding array<{element_type}>"
    )
    query_df = df.filter("vec_id = 0")
    assert TopKSearch(1, euclidean).search(query_df, df).collect() == [(0, 1, 1, score)]
    with pytest.raises(Exception, match="does not fit"):
        TopKSearch(2, euclidean).search(query_df, df).collect()


def test_raises_when_score_overflows_long():
    table = pa.table({"vec_id": [0, 1], "embedding": [[2**32], [2**31]]})
    with pytest.raises(OverflowError):
        TopKSearch()._search_tile(table[:1], table)


def test_empty_queries_or_candidates(spark):
    df = create_df_from_tuples(spark, [(1, [1.0])], "embeddings")
    empty_df = create_df_from_tuples(spark, [], "embeddings")
    assert [
        TopKSearch().search(*pair).collect()
        for pair in ((df, empty_df), (empty_df, df), (empty_df, empty_df))
    ] == [[]] * 3


def test_sample_results_match_reference_sql(spark, sample_dir):
    assert_rows(
        queries.nearest_vectors(spark, sample_dir),
        select(sample_dir, statements.NEAREST_VECTORS),
    )
