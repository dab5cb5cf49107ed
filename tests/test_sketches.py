"""Tests that compare sketch estimates with exact counts."""

import itertools
from collections import defaultdict

from grantmill.sketches import queries
from grantmill.sketches.bloom import BloomFilter
from tests.support import assignee, cpc, inventor, make_release, select, write_tables


def check_distinct_inventors(spark, data_dir):
    exact_counts = {
        (section, year): count
        for section, year, count in select(
            data_dir,
            """
        SELECT section, grant_year, count(DISTINCT id)
        FROM dated_patents, unnest(section_ids) AS s (section), unnest(team) AS t (id)
        GROUP BY CUBE (section, grant_year)""",
        )
    }
    estimates = queries.approx_distinct_inventors(spark, data_dir).collect()
    assert len(estimates) == len(exact_counts)
    for section, year, estimate in estimates:
        assert abs(estimate - exact_counts[section, year]) <= max(
            2, 0.05 * exact_counts[section, year]
        )


def check_shared_inventors(spark, data_dir):
    inventors_by_term = {
        term: set(ids)
        for term, ids in select(
            data_dir,
            """
        SELECT term, list(id)
        FROM patents, unnest(team) AS t (id), unnest(assignees) AS listed (a)
        JOIN watch_terms ON contains(a.assignee_organization, term)
        GROUP BY term""",
        )
    }
    estimates = queries.approx_shared_inventors(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == list(
        itertools.combinations(sorted(inventors_by_term), 2)
    )
    for term_a, term_b, approx_union, approx_intersection in estimates:
        exact_union = len(inventors_by_term[term_a] | inventors_by_term[term_b])
        exact_intersection = len(inventors_by_term[term_a] & inventors_by_term[term_b])
        assert max(
            abs(approx_union - exact_union),
            abs(approx_intersection - exact_intersection),
        ) <= max(2, 0.05 * exact_union)
        assert 0 <= approx_intersection <= approx_union


def test_distinct_inventors(spark, data_dir):
    check_distinct_inventors(spark, data_dir)


def test_shared_inventors(spark, data_dir):
    check_shared_inventors(spark, data_dir)


def test_distinct_counts_stay_accurate_when_cardinality_exceeds_sketch_size(
    spark, tmp_path
):
    releases = [
        make_release(
            seq,
            f"p{seq}",
            inventors=[inventor(f"i{seq}-{i}") for i in range(50)],
            cpcs=[cpc("g", "AB"[seq % 2])],
            assignees=[
                assignee("a", organization=["Left", "Right", "Left Right"][seq % 3])
            ],
        )
        for seq in range(2400)
    ]
    data_dir = write_tables(
        tmp_path,
        patent_docs=releases,
        watch_terms=[{"term": "Left"}, {"term": "Right"}],
    )
    check_distinct_inventors(spark, data_dir)
    check_shared_inventors(spark, data_dir)


def test_citation_quantiles(spark, data_dir):
    citations_by_group = dict(
        select(
            data_dir,
            """
        SELECT group_id, list(cited_by) FROM patents, unnest(group_ids) AS g (group_id)
        WHERE cited_by IS NOT NULL GROUP BY ALL""",
        )
    )
    estimates = queries.approx_citation_quantiles(spark, data_dir).collect()
    assert sorted(row.group_id for row in estimates) == sorted(citations_by_group)
    for group_id, patent_count, *quantiles in estimates:
        values = citations_by_group[group_id]
        assert patent_count == len(values) and quantiles == sorted(quantiles)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert quantile in values
            assert (
                sum(value < quantile for value in values)
                <= (probability + 0.005) * patent_count
            )
            assert (
                sum(value <= quantile for value in values)
                >= (probability - 0.005) * patent_count
            )


def check_frequent_keys(spark, data_dir):
    exact_counts = defaultdict(dict)
    for entity_type, key, count in select(
        data_dir,
        """
        SELECT *, count(*) FROM (
            SELECT 'assignee' AS entity_type, unnest([a.assignee_id FOR a IN assignees]) AS id FROM patent_docs
            UNION ALL SELECT 'inventor', unnest([i.inventor_id FOR i IN inventors]) FROM patent_docs
            UNION ALL SELECT 'cpc', unnest([c.cpc_group_id FOR c IN cpcs]) FROM patent_docs)
        WHERE id IS NOT NULL GROUP BY ALL""",
    ):
        exact_counts[entity_type][key] = count
    estimates = queries.approx_frequent_keys(spark, data_dir).collect()
    for entity_type, counts in exact_counts.items():
        total, rows = sum(counts.values()), [
            row for row in estimates if row.entity_type == entity_type
        ]
        assert {key for key, count in counts.items() if count * 500 >= total} <= {
            row.entity_id for row in rows
        }
        for _, key, estimate, total_mentions in rows:
            assert total_mentions == total and counts[key] >= 0.001 * total
            assert abs(estimate - counts[key]) <= 0.0005 * total


def test_frequent_keys(spark, data_dir):
    check_frequent_keys(spark, data_dir)


def test_frequent_keys_stay_accurate_when_cardinality_exceeds_sketch_size(
    spark, tmp_path
):
    def make_inventors(seq):
        return [
            inventor(f"frequent{seq % 20}"),
            *[inventor(f"rare{seq}-{i}") for i in range(24)],
        ]

    releases = [
        make_release(seq, f"p{seq}", inventors=make_inventors(seq))
        for seq in range(4000)
    ]
    check_frequent_keys(spark, write_tables(tmp_path, patent_docs=releases))


def test_known_patents(spark, data_dir):
    stored_numbers = {
        number
        for number, in select(data_dir, "SELECT patent_number FROM stored_patents")
    }
    landed_counts = select(
        data_dir,
        "SELECT patent_number, count(*) FROM landed_patents WHERE patent_number NOTNULL GROUP BY 1",
    )
    results = queries.approx_known_patents(spark, data_dir).collect()
    assert sorted(row[:2] for row in results) == sorted(landed_counts)
    assert all(
        row.maybe_stored for row in results if row.patent_number in stored_numbers
    )
    false_positive_flags = [
        row.maybe_stored for row in results if row.patent_number not in stored_numbers
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 3


def test_bloom_filter_is_compact_and_reloadable_with_low_false_positive_rate(
    spark, tmp_path
):
    keys_df = spark.range(100_000).selectExpr("id", "string(300000000 + id) AS key")
    filter_dir = tmp_path / "summary"
    BloomFilter.build(keys_df.filter("id < 50000"), "key", str(filter_dir))
    assert (
        sum(path.stat().st_size for path in filter_dir.glob("*.parquet")) < 2 * 50_000
    )

    result_df = BloomFilter.load(spark, str(filter_dir)).probe(keys_df, "key", "maybe")
    assert result_df.filter("id < 50000 AND NOT maybe").count() == 0
    assert result_df.filter("id >= 50000 AND maybe").count() < 0.01 * 50_000
