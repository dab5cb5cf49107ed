"""Tests for the Jaccard similarity join and its stages against a brute-force all-pairs comparison."""

import random
import re
import string
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from grantmill.llm import islands, queries, statements
from grantmill.llm.arrays import mix
from grantmill.llm.jaccard_join import JaccardJoin
from grantmill.llm.shingles import ShingleSets
from grantmill.llm.voronoi import BOTH, Join, partition_join, linked_blocks
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    prose,
    create_df_from_tuples,
    select,
    add_conflicting_columns,
)
from tests.support import assert_rows

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, width=5):
    words = re.findall(r"[^ \t-\r]+", (text or "").translate(ASCII_LOWERCASE_TABLE))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def brute_force_similar_pairs(texts, width=5, threshold_pct=80):
    sets = [shingles(text, width) for text in texts]
    pairs = combinations(range(len(sets)), 2)
    return [
        (a, b)
        for a, b in pairs
        if sets[a]
        and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    ]


def expected_components(rows):
    edges = brute_force_similar_pairs([text for _, text in rows])
    components = [{node} for node in range(len(rows))]
    for a, b in edges:
        for node in (merged := components[a] | components[b]):
            components[node] = merged
    return [
        (
            doc_id,
            len(shingles(text)),
            min(
                (
                    rows[member][0]
                    for member in components[node]
                    if rows[member][0] is not None
                ),
                default=None,
            ),
            sum(node in edge for edge in edges),
        )
        for node, (doc_id, text) in enumerate(rows)
    ]


def make_near_duplicate_texts():
    """Generate near-duplicates above and below the threshold, a long transitive chain, and texts sharing a passage."""
    base_text = prose("crowd", 150)
    chain_words = prose("chain", 700).split()
    passage = prose("passage", 60)
    texts = [replace_random_words(base_text, seed, seed % 4) for seed in range(70)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 600, 6)]
    texts += [f"{passage} {prose(seed, seed)}" for seed in range(40)]
    texts += [prose(f"lone {seed}", 30) for seed in range(20)] + [base_text.upper()]
    random.Random(0).shuffle(texts)
    return texts


def make_all_pairs_join(num_texts):
    return Join(np.arange(num_texts), np.full(num_texts, BOTH)), mix(
        np.arange(num_texts, dtype=np.uint64)
    )


def collect_similar_pairs(joins, sets, random_keys, threshold_pct=80):
    return sorted(
        tuple(sorted((rows[a], columns[b])))
        for join in joins
        for rows, columns, adjacency in linked_blocks(
            join, sets, random_keys, threshold_pct
        )
        for a, b in zip(*np.nonzero(adjacency))
    )


@settings(deadline=None)
@given(
    st.lists(st.text("aB \té", max_size=30).filter(shingles), min_size=1, max_size=40),
    st.integers(1, 3),
    st.integers(1, 100),
)
def test_single_task_join_matches_brute_force(texts, width, threshold_pct):
    sets, (join, random_keys) = ShingleSets.of(
        pa.array(texts), width
    ), make_all_pairs_join(len(texts))
    assert sets.sizes.tolist() == [len(shingles(text, width)) for text in texts]
    assert collect_similar_pairs(
        [join], sets, random_keys, threshold_pct
    ) == brute_force_similar_pairs(texts, width, threshold_pct)


@pytest.mark.parametrize("slack", [0, 0.2])
def test_partitioned_join_finds_each_similar_pair_exactly_once(slack):
    texts = make_near_duplicate_texts()
    sets, (join, random_keys) = ShingleSets.of(pa.array(texts), 5), make_all_pairs_join(
        len(texts)
    )
    partitions = [join]
    for _ in range(2):
        partitions = [
            part
            for parent in partitions
            for _, part in partition_join(
                parent, sets, parent.members[:4], random_keys, 0.2, slack
            )
        ]
    assert collect_similar_pairs(
        partitions, sets, random_keys
    ) == brute_force_similar_pairs(texts)
    assert sum(part.pairs for part in partitions) < join.pairs


def test_texts_far_from_partition_boundaries_are_not_replicated():
    texts = [replace_random_words(prose(i % 3, 200), i, 1) for i in range(30)]
    sets, (join, random_keys) = ShingleSets.of(pa.array(texts), 5), make_all_pairs_join(
        30
    )
    partitions = [
        part.members.tolist()
        for _, part in partition_join(join, sets, np.arange(3), random_keys, 0.2)
    ]
    assert partitions == [list(range(pivot, 30, 3)) for pivot in range(3)]


def test_shared_passage_does_not_create_candidate_component(spark):
    texts = [f"{prose('passage', 60)} {prose(seed, 40)}" for seed in range(50)]
    texts.append(replace_random_words(texts[0], 0, 1))
    nodes = [
        (70_000 * node, text, len(shingles(text))) for node, text in enumerate(texts)
    ]
    components = islands.find_candidate_components(
        create_df_from_tuples(spark, nodes, "node long, text string, n_shingles long"),
        5,
        80,
    )
    assert_rows(components, [(0, 0), (3_500_000, 0)])


@pytest.mark.parametrize("length", [10, 400])
def test_shared_passage_emits_one_posting_per_text_regardless_of_length(length):
    passage = prose("passage", length)
    hashes = ShingleSets.of(pa.array([passage]), 5).members.view(np.int64)
    broadcast_stub = SimpleNamespace(
        value=pd.DataFrame({"level": np.int32(5), "anchor": 0}, index=hashes)
    )
    texts = [f"{passage} {prose(seed, 40)}" for seed in range(50)]
    batch = pa.record_batch(
        {
            "node": range(50),
            "text": texts,
            "n_shingles": [len(shingles(text)) for text in texts],
        }
    )
    rows = [
        tuple(row.values())
        for postings in islands._common_postings([batch], 5, broadcast_stub)
        for row in postings.to_pylist()
    ]
    assert sorted(rows) == [(node, 5, 0, len(hashes)) for node in range(50)]


def test_multilevel_partitioning_matches_brute_force(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(islands, "MIN_COMMON_TEXTS", 32)
    rows = list(enumerate(make_near_duplicate_texts()))
    assert_rows(
        JaccardJoin(task_shingles=12_000).components(documents(spark, rows)),
        expected_components(rows),
    )


def make_edge_case_rows():
    words = prose("edge", 14).split()
    threshold_rows = [
        (30, " ".join(words[:9])),
        (31, " ".join(words[:8])),
        (32, " ".join(words[:7])),
    ]
    other_rows = [
        (4, "one"),
        (20, "ONE\n"),
        (21, ""),
        (None, "one"),
        (None, "no id"),
        (4, "same id"),
        (22, "école"),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *threshold_rows,
        *other_rows,
        (23, "ÉCOLE"),
        (-1, replace_random_words(EDGE_CASE_TEXTS[9], 0, 50)),
    ]


def test_handles_edge_cases_and_duplicate_rows(spark):
    df = add_conflicting_columns(
        documents(spark, make_edge_case_rows()), "digest node part n_shingles"
    )
    assert_rows(
        JaccardJoin().components(df), expected_components(make_edge_case_rows())
    )


def test_keeps_one_full_row_per_component(spark):
    df = add_conflicting_columns(
        documents(spark, make_edge_case_rows()), "digest row _rank"
    )
    deduplicated_df = JaccardJoin().representatives(df)
    assert deduplicated_df.columns == df.columns
    expected_ids = [-1, 0, 1, 2, 3, 4, 4, 5, 6, 7, 8, 21, 22, 23, 30, 32, None]
    assert_rows(
        deduplicated_df.select("doc_id", "digest"),
        [(doc_id, "mine") for doc_id in expected_ids],
    )


def test_empty_table(spark):
    assert JaccardJoin().components(documents(spark, [])).collect() == []


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_rows(
        queries.near_duplicates(spark, sample_dir),
        select(sample_dir, statements.NEAR_DUPLICATES),
    )
