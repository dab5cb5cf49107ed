"""Tests that temperature sampling weights match their definitions and that source mixtures match the weights."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from grantmill.llm import queries
from grantmill.llm.mixing import mix_sources, temperature_weights
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    create_df_from_tuples,
    add_conflicting_columns,
)
from tests.support import get_physical_plan

SOURCE_SIZES = {"web": 9_000, "books": 900, "code": 100}


def weights(spark, **options):
    sources_df = create_df_from_tuples(
        spark, [*SOURCE_SIZES.items(), ("nothing", 0)], "source string, tokens long"
    )
    return {
        row.source: row for row in temperature_weights(sources_df, **options).collect()
    }


@pytest.fixture
def corpus(spark):
    sources = [
        source for source, tokens in SOURCE_SIZES.items() for _ in range(tokens // 10)
    ]
    return documents(
        spark,
        [
            (doc_id, prose(doc_id, 10), "en", source)
            for doc_id, source in enumerate(sources)
        ],
    )


def test_weights_meet_target_entropy(spark):
    actual = weights(spark, target_entropy=0.8, max_epochs=100)
    assert -sum(
        row.weight * math.log(row.weight) for row in actual.values()
    ) == pytest.approx(0.8 * math.log(3), 1e-5)
    assert actual["web"].weight / actual["code"].weight == pytest.approx(
        90 ** actual["web"].exponent
    )
    assert (
        sum(row.weight for row in actual.values()) == pytest.approx(1)
        and actual.keys() == SOURCE_SIZES.keys()
    )


def test_rebalances_slightly_skewed_sources(spark):
    def entropy(probabilities):
        return -sum(p * math.log2(p) for p in probabilities)

    rows = [
        (doc_id, prose(doc_id, 10), "en", "web" if doc_id < 110 else "books")
        for doc_id in range(200)
    ]
    mixed_rows = mix_sources(documents(spark, rows)).collect()
    source_weights = {row.source: row.source_weight for row in mixed_rows}
    assert entropy(source_weights.values()) == pytest.approx(
        (entropy([0.55, 0.45]) + 1) / 2
    )
    assert Counter(row.source for row in mixed_rows) == {"web": 108, "books": 93}


def test_highly_skewed_sources_default_to_minimum_target_entropy(spark):
    assert weights(spark, max_epochs=100) == weights(
        spark, target_entropy=0.98, max_epochs=100
    )


def test_max_epochs_overrides_target_entropy(spark):
    assert weights(spark, target_entropy=1, max_epochs=3)[
        "code"
    ].weight == pytest.approx(0.03, 1e-4)


def test_exponent_is_bounded_by_uniform_and_proportional_weighting(spark):
    assert weights(spark, target_entropy=0.1)["web"].weight == pytest.approx(0.9)
    assert weights(spark, target_entropy=1, max_epochs=100)[
        "web"
    ].weight == pytest.approx(1 / 3, 1e-4)


def test_rejects_budget_unreachable_within_max_epochs(spark):
    with pytest.raises(ValueError, match="cannot fill"):
        weights(spark, budget=30_000, max_epochs=2)


def test_each_source_gets_full_epochs_then_partial_epoch(spark, corpus, as_if_large):
    options = {"budget": 8_000, "target_entropy": 0.8, "max_epochs": 20}
    mixed_rows = mix_sources(corpus, block_tokens=70, **options).collect()
    for source, allocation in weights(spark, **options).items():
        rows = sorted(
            (row for row in mixed_rows if row.source == source),
            key=lambda row: row.mix_position,
        )
        assert [row.mix_position * allocation.quota for row in rows] == pytest.approx(
            range(0, allocation.quota, 10)
        )
        assert [row.epoch for row in rows] == [
            start // allocation.tokens for start in range(0, allocation.quota, 10)
        ]
        assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows)
    orders = [
        [
            row.doc_id
            for row in sorted(mixed_rows, key=lambda row: row.mix_position)
            if (row.source, row.epoch) == ("books", epoch)
        ]
        for epoch in (0, 1)
    ]
    assert sorted(orders[0]) == sorted(orders[1]) and orders[0] != orders[1]


def test_mixture_depends_on_seed_but_not_partitioning(corpus):
    baseline = set(mix_sources(corpus).collect())
    assert (
        set(mix_sources(corpus.repartition(5)).collect())
        == baseline
        != set(mix_sources(corpus, seed=1).collect())
    )


def test_edge_case_and_duplicate_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (4, "one"),
        (None, "no id"),
        (20, None, "en", "silent"),
    ]
    mixed_df = mix_sources(
        add_conflicting_columns(documents(spark, rows), "row draw block quota epoch"),
        budget=60_000,
        seed=3,
    )
    doc_counts = Counter(
        row.doc_id
        for row in mixed_df.where("row = 'mine' AND epoch = 0")
        .select("doc_id")
        .collect()
    )
    assert doc_counts == Counter(row[0] for row in rows[:-1])


def test_uses_provided_token_counts(spark, corpus):
    assert (
        mix_sources(
            corpus, budget=500, target_entropy=0, tokens=F.lit(1), describe=False
        ).count()
        == 500
    )


def test_empty_table(spark):
    assert mix_sources(documents(spark, [])).collect() == []


def test_mixes_sample_without_python_udfs(spark, sample_dir):
    mixed_df = queries.temperature_mix(spark, sample_dir)
    assert mixed_df.count() and not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(mixed_df)
    )
