"""Tests for the models on held-out patents, and for similarity search against a brute-force baseline."""

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import date
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F

from grantmill.models import cosine_search, cosine_tiles, predict, queries, topics
from grantmill.sources.tables import read_releases
from tests.support import (
    assert_rows,
    assignee,
    cpc,
    create_input_df,
    make_release,
    select,
    write_tables,
)

RECENT_PATENTS_SQL = "FROM dated_patents WHERE grant_year >= 2022"
PROCESSING_DAYS_SQL = "CASE WHEN regexp_full_match(patent_processing_time, '[0-9]{1,9}') THEN patent_processing_time::INTEGER END"


def test_cpc_section_predictions(spark, data_dir, sample_dir):
    scored_df = queries.predict_cpc_section(spark, data_dir)
    assert_rows(
        scored_df.drop("predicted_section"),
        select(data_dir, f"SELECT patent_number, main_section {RECENT_PATENTS_SQL}"),
    )
    rows = scored_df.collect()
    train_labels = select(
        data_dir,
        "SELECT main_section FROM dated_patents WHERE grant_year < 2022 AND main_section NOTNULL",
    )
    assert {(row.predicted_section,) for row in rows} <= set(train_labels)
    if data_dir == sample_dir:
        assert (
            statistics.mean(
                row.actual_section == row.predicted_section
                for row in rows
                if row.actual_section
            )
            >= 0.7
        )


def test_processing_time_predictions(spark, data_dir, sample_dir):
    scored_df = queries.predict_processing_time(spark, data_dir)
    assert_rows(
        scored_df.drop("predicted_days"),
        select(
            data_dir,
            f"SELECT patent_number, {PROCESSING_DAYS_SQL} {RECENT_PATENTS_SQL}",
        ),
    )
    rows = scored_df.collect()
    assert all(0 <= row.predicted_days < math.inf for row in rows)
    if data_dir == sample_dir:
        [(median,)] = select(
            data_dir,
            f"SELECT median({PROCESSING_DAYS_SQL}) FROM dated_patents WHERE grant_year < 2022",
        )
        labeled_rows = [row for row in rows if row.actual_days is not None]
        error = sum(abs(row.actual_days - row.predicted_days) for row in labeled_rows)
        assert (
            error / sum(abs(row.actual_days - median) for row in labeled_rows) <= 0.75
        )


def test_highly_cited_probabilities(spark, data_dir, sample_dir):
    scored_df = queries.predict_highly_cited(spark, data_dir)
    assert_rows(
        scored_df.drop("probability"),
        select(data_dir, f"SELECT patent_number, cited_by >= 10 {RECENT_PATENTS_SQL}"),
    )
    rows = scored_df.collect()
    assert all(0 <= row.probability <= 1 for row in rows)
    if data_dir == sample_dir:
        positives, negatives = (
            [row.probability for row in rows if row.highly_cited is label]
            for label in (True, False)
        )
        assert (
            statistics.mean(
                (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
            )
            >= 0.65
        )


def test_predictions_have_no_target_leakage(spark, sample_dir, tmp_path):
    releases_df = read_releases(spark, sample_dir)
    cutoff = date(2022, 1, 1)
    masked_df = releases_df.withColumns(
        {
            "patent_processing_time": F.when(
                F.col("patent_date") < "2022", F.col("patent_processing_time")
            ),
            "patent_average_processing_time": F.lit("1"),
        }
    )
    examples_df = predict.PROCESSING_TIME.examples(masked_df)
    predict.PROCESSING_TIME.train(examples_df, cutoff, str(tmp_path / "model"))
    scored_df = predict.PROCESSING_TIME.score(
        examples_df, cutoff, str(tmp_path / "model")
    )
    baseline_df = queries.predict_processing_time(spark, sample_dir)
    assert_rows(
        scored_df.drop("actual_days"), baseline_df.drop("actual_days").collect()
    )


def test_empty_training_set_is_rejected(spark, sample_dir):
    with pytest.raises(ValueError, match="no patent before 1990"):
        queries.predict_highly_cited(spark, sample_dir, cutoff=date(1990, 1, 1))


def test_assignee_clustering(spark, data_dir, sample_dir):
    portfolios = select(
        data_dir,
        """
        SELECT id, count(*), flatten(list(section_ids)) FROM patents, unnest(holders) AS h (id)
        WHERE len(section_ids) > 0 GROUP BY id HAVING count(*) >= 5""",
    )
    features = sorted({section for *_, sections in portfolios for section in sections})
    profiles = {
        key: np.array([sections.count(feature) for feature in features]) / len(sections)
        for key, _, sections in portfolios
    }
    clusters_df = queries.cluster_assignees(spark, data_dir)
    segments = {row.assignee_id: row.segment for row in clusters_df.collect()}
    assert set(segments.values()) <= set(range(8))

    def distance_to_centroid(key):
        centroid = np.mean(
            [
                profile
                for other, profile in profiles.items()
                if segments[other] == segments[key]
            ],
            axis=0,
        )
        return np.linalg.norm(profiles[key] - centroid)

    assert_rows(
        clusters_df,
        [
            (key, patent_count, segments[key], distance_to_centroid(key))
            for key, patent_count, _ in portfolios
        ],
    )
    total_sum_of_squares = np.var(list(profiles.values()), axis=0).sum() * len(profiles)
    assert (
        sum(distance_to_centroid(key) ** 2 for key in profiles) / total_sum_of_squares
        <= 0.5
    )


def test_recommendations(spark, data_dir, sample_dir):
    train_groups = defaultdict(set)
    holdout_groups = defaultdict(set)
    for year, key, groups in select(
        data_dir, "SELECT grant_year, unnest(holders), group_ids FROM dated_patents"
    ):
        if groups:
            (train_groups if year < 2022 else holdout_groups)[key].update(groups)
    known_groups = set().union(*train_groups.values())
    recommendations = defaultdict(list)
    for row in sorted(queries.recommend_cpc_groups(spark, data_dir).collect()):
        recommendations[row.assignee_id].append(row)

    assert set(recommendations) <= set(train_groups)
    for key, used_groups in train_groups.items():
        rows = recommendations[key]
        assert [row.suggestion_rank for row in rows] == list(
            range(1, min(5, len(known_groups - used_groups)) + 1)
        )
        assert len(
            {row.group_id for row in rows} & (known_groups - used_groups)
        ) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
    if data_dir == sample_dir:
        eval_assignees = [
            key for key in train_groups if holdout_groups[key] - train_groups[key]
        ]
        assert (
            statistics.mean(
                any(row.group_id in holdout_groups[key] for row in recommendations[key])
                for key in eval_assignees
            )
            >= 0.3
        )


def test_recommendations_match_brute_force_scoring(spark, data_dir):
    patent_counts = Counter()
    cooccurrences = Counter()
    usage_by_assignee = defaultdict(Counter)
    train_filter = "grant_year < 2022 AND len(holders) > 0 AND len(group_ids) > 0"
    for assignee_ids, groups in select(
        data_dir, f"SELECT holders, group_ids FROM dated_patents WHERE {train_filter}"
    ):
        patent_counts.update(groups)
        cooccurrences.update(permutations(groups, 2))
        for key in assignee_ids:
            usage_by_assignee[key].update(groups)

    def score(usage, group):
        affinity = sum(
            cooccurrences[used_group, group] / (patent_counts[used_group] + 2) * count
            for used_group, count in usage.items()
        )
        return round(
            affinity / usage.total() + 0.3 * patent_counts[group] / total_usage, 12
        )

    expected, total_usage = [], patent_counts.total()
    for key, usage in usage_by_assignee.items():
        top_groups = sorted(
            (-score(usage, group), group)
            for group in patent_counts.keys() - usage.keys()
        )[:5]
        expected += [
            (key, rank, group, -negated_score)
            for rank, (negated_score, group) in enumerate(top_groups, 1)
        ]
    assert_rows(queries.recommend_cpc_groups(spark, data_dir), expected)


def test_every_abstract_with_tokens_gets_topic_distribution(spark, data_dir):
    rows = queries.abstract_topics(spark, data_dir).collect()
    assert sorted(row[:1] for row in rows) == sorted(
        select(data_dir, "SELECT patent_number FROM patents")
    )
    patents_with_tokens = select(
        data_dir,
        r"SELECT patent_number FROM patents WHERE patent_abstract ~ '(?s).*[\pL\p{Nd}].*'",
    )
    assert sorted(row[:1] for row in rows if row.mix is not None) == sorted(
        patents_with_tokens
    )
    for row in rows:
        if row.mix is None:
            assert row[1:] == (None,) * 4
        else:
            assert sum(row.mix) == pytest.approx(1) and row.mix[
                row.main_topic
            ] == row.main_share == max(row.mix)


def test_topic_model_recovers_synthetic_topics_in_held_out_abstracts(spark, tmp_path):
    rng = random.Random(5)

    def make_patent(seq):
        topic = "abc"[seq % 3]
        text = " ".join(
            ["the", "of", *[f"{topic}{rng.randrange(150)}" for _ in range(15)]]
        )
        return make_release(seq, f"{topic}{seq}", patent_abstract=text)

    train_df = topics.tokenize_abstracts(
        create_input_df(spark, "patent_docs", map(make_patent, range(900)))
    )
    holdout_df = topics.tokenize_abstracts(
        create_input_df(spark, "patent_docs", map(make_patent, range(900, 990)))
    )
    topics.train(train_df, str(tmp_path / "model"), topics=6)
    assignments = topics.assign_topics(holdout_df, str(tmp_path / "model")).collect()
    assert (
        statistics.mean(
            row.main_words[0] == row.patent_number[0] for row in assignments
        )
        >= 0.95
    )


def test_every_abstract_gets_distribution_despite_dominant_topic_and_large_vocabulary(
    spark, tmp_path
):
    def make_abstract(seq):
        return " ".join(
            [
                "the",
                *(
                    [f"w{seq}x{index}" for index in range(100)]
                    if seq % 3
                    else ["heat", "pump"] * 5
                ),
            ]
        )

    releases = [
        make_release(
            seq, f"p{seq}", patent_abstract=make_abstract(seq) if seq else "the"
        )
        for seq in range(900)
    ]
    assignments = queries.abstract_topics(
        spark, write_tables(tmp_path, patent_docs=releases)
    ).collect()
    assert [sum(row.mix) for row in assignments] == pytest.approx([1] * 900)
    [label] = {
        row.main_words
        for row in assignments
        if int(row.patent_number[1:]) in range(3, 900, 3)
    }
    assert {"heat", "pump"} <= set(label.split())


def compute_exact_prior_art(data_dir):
    """Map each patent to all earlier patents with TF-IDF cosine similarity of at least 0.7, most similar first."""
    patents = select(
        data_dir,
        "SELECT patent_number, grant_date, concat_ws(' ', patent_title, patent_abstract) FROM dated_patents",
    )
    term_freqs = [
        Counter(word.lower() for word in regex.findall(r"[\p{L}\p{Nd}]+", text))
        for *_, text in patents
    ]
    doc_freq = Counter(word for term_freq in term_freqs for word in term_freq)
    word_index = {word: index for index, word in enumerate(doc_freq)}
    vectors = np.zeros((len(term_freqs), len(doc_freq)))
    for vector, term_freq in zip(vectors, term_freqs):
        for word, count in term_freq.items():
            vector[word_index[word]] = count * math.log(
                len(term_freqs) / doc_freq[word]
            )
        vector /= np.linalg.norm(vector) or 1
    prior_art = {}
    for (number, grant_date, _), cosines in zip(patents, vectors @ vectors.T):
        similar_indices = np.flatnonzero(cosines >= 0.7)
        matches = [
            (patents[index][0], cosines[index])
            for index in similar_indices
            if patents[index][1] < grant_date
        ]
        prior_art[number] = dict(
            sorted(matches, key=lambda entry: (-round(entry[1], 12), entry[0]))
        )
    return prior_art


def compute_exact_top_three(data_dir):
    ground_truth = compute_exact_prior_art(data_dir)
    return [
        (number, *entry)
        for number, matches in ground_truth.items()
        for entry in list(matches.items())[:3]
    ]


def test_prior_art(spark, data_dir):
    ground_truth = compute_exact_prior_art(data_dir)
    rows = queries.prior_art_candidates(spark, data_dir).collect()
    assert max(Counter(row.patent_number for row in rows).values()) <= 3
    for number, prior, similarity in rows:
        assert similarity == pytest.approx(ground_truth[number][prior])
    expected_pairs = {
        (number, prior)
        for number, matches in ground_truth.items()
        for prior in list(matches)[:3]
    }
    assert len(expected_pairs & {row[:2] for row in rows}) / len(expected_pairs) == 1


def test_prior_art_is_exact_with_many_duplicate_texts(spark, tmp_path, as_if_large):
    rng = random.Random(1)
    texts = [
        "Spring valve",
        "valve, SPRING!",
        "rotor blade",
        "rotor blade hub",
        "kiln",
        None,
    ]
    releases = [
        make_release(
            seq,
            f"p{seq}",
            patent_title=texts[seq % 6],
            patent_date=f"2021-03-{rng.randint(10, 19)}",
        )
        for seq in range(600)
    ]
    data_dir = write_tables(tmp_path, patent_docs=releases)
    assert_rows(
        queries.prior_art_candidates(spark, data_dir), compute_exact_top_three(data_dir)
    )


def test_prior_art_is_exact_with_many_near_duplicates(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(cosine_search, "BLOCK_SIZE", 16)
    rng = random.Random(4)
    boilerplate = [f"b{index}" for index in range(30)]

    def make_title_words(seq):
        if seq % 3:
            return [f"w{rng.randrange(40)}" for _ in range(3)]
        extra_words = rng.choice([[], [f"w{rng.randrange(40)}"], [f"own{seq}"]])
        return rng.sample(boilerplate, rng.randint(27, 30)) + extra_words

    releases = [
        make_release(
            seq,
            f"p{seq}",
            patent_title=" ".join(make_title_words(seq)),
            patent_date=f"2021-03-{rng.randint(10, 29)}",
        )
        for seq in range(600)
    ]
    data_dir = write_tables(tmp_path, patent_docs=releases)
    assert_rows(
        queries.prior_art_candidates(spark, data_dir), compute_exact_top_three(data_dir)
    )


def test_shuffled_rows_scale_linearly_with_near_duplicates(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(cosine_search, "BLOCK_SIZE", 16)
    row_counts = Counter()
    original_score_visits = cosine_search._score_visits
    rng = random.Random(6)

    def make_title(seq):
        unique_words = [f"own{seq}x{index}" for index in range(rng.randint(1, 2))]
        return " ".join(
            unique_words
            if seq % 3
            else [*unique_words, *(f"b{index}" for index in range(200))]
        )

    for size in (450, 900):

        def score_visits_spy(df, *args, size=size):
            row_counts[size] += df.count()
            return original_score_visits(df, *args)

        monkeypatch.setattr(cosine_search, "_score_visits", score_visits_spy)
        releases = [
            make_release(
                seq,
                f"p{seq}",
                patent_title=make_title(seq),
                patent_date=f"2021-03-{rng.randint(10, 29)}",
            )
            for seq in range(size)
        ]
        data_dir = write_tables(tmp_path / str(size), patent_docs=releases)
        assert_rows(
            queries.prior_art_candidates(spark, data_dir),
            compute_exact_top_three(data_dir),
        )
    assert 0 < row_counts[900] <= 2.2 * row_counts[450]


def test_tile_receives_each_patent_once_truncated_at_tile_word(
    spark, tmp_path, monkeypatch
):
    original_tile_matches = cosine_search.tile_matches

    def validate_and_score_tile(tile, *args):
        assert len(tile["patent_number"].unique()) == len(tile)
        assert [max(words) for words in tile["words"].to_pylist()] == tile[
            "word"
        ].to_pylist()
        return original_tile_matches(tile, *args)

    monkeypatch.setattr(cosine_search, "tile_matches", validate_and_score_tile)
    rng = random.Random(7)
    titles = [" ".join(f"w{rng.randrange(25)}" for _ in range(6)) for _ in range(200)]
    releases = [
        make_release(
            seq,
            f"p{seq}",
            patent_title=title,
            patent_date=f"2021-03-{rng.randint(10, 29)}",
        )
        for seq, title in enumerate(titles)
    ]
    data_dir = write_tables(tmp_path, patent_docs=releases)
    assert_rows(
        queries.prior_art_candidates(spark, data_dir), compute_exact_top_three(data_dir)
    )


@pytest.mark.parametrize("vocabulary", [8, 60])
def test_tile_spanning_multiple_matrix_products_matches_brute_force(vocabulary):
    rng, size = np.random.default_rng(3), 2_500
    words = rng.integers(vocabulary, size=(size, 8))
    days = rng.integers(300, size=size)
    is_candidate, is_query = rng.random((2, size)) < 0.9
    idf = cosine_tiles.IdfWeights(
        np.arange(vocabulary), np.sort(rng.random(vocabulary)) + 1
    )
    vectors = (
        np.array([np.bincount(row, minlength=vocabulary) for row in words]) * idf.values
    )
    norms = np.linalg.norm(vectors, axis=1)
    cosines = (
        (vectors @ vectors.T / np.outer(norms, norms)).round(12)
        * np.greater.outer(days, days)
        * is_candidate
    )
    top_indices = np.argsort(-cosines, axis=1, kind="stable")[:, :3]
    expected_pairs = [
        (i, j)
        for i in np.flatnonzero(is_query)
        for j in top_indices[i]
        if cosines[i, j] >= 0.7
    ]

    tile = pa.table(
        {
            "patent_number": np.arange(size),
            "day": days,
            "words": words.tolist(),
            "norm": norms,
            "host": is_candidate,
            "to_beat": pa.array(np.full(size, 0.7), mask=~is_query),
        }
    )
    query_ids, match_ids, similarities = (
        cosine_tiles.tile_matches(tile, idf, 3).to_pydict().values()
    )
    assert expected_pairs and sorted(zip(query_ids, match_ids)) == sorted(
        expected_pairs
    )
    assert similarities == pytest.approx(cosines[query_ids, match_ids].tolist())


def test_clustering_with_fewer_profiles_than_segments(spark, tmp_path):
    releases = [
        make_release(
            seq, f"p{seq}", assignees=[assignee(f"a{seq % 2}")], cpcs=[cpc("g", "A")]
        )
        for seq in range(10)
    ]
    clusters_df = queries.cluster_assignees(
        spark, write_tables(tmp_path, patent_docs=releases)
    )
    assert_rows(clusters_df, [("a0", 5, 0, 0.0), ("a1", 5, 0, 0.0)])


def test_clustering_uses_all_100_sections_as_features(spark, tmp_path):
    """Eight assignee types share 68 sections and are distinguishable only by the 32 rarest."""

    def make_sections(number):
        rare_sections = [f"rare{number % 8}-{index}" for index in range(4)]
        return [
            *[f"common{index}" for index in range(68) if index != number],
            *rare_sections,
        ]

    releases = [
        make_release(
            seq,
            f"p{seq}",
            assignees=[assignee(str(seq % 16))],
            cpcs=[cpc("g", section) for section in make_sections(seq % 16)],
        )
        for seq in range(80)
    ]
    rows = queries.cluster_assignees(
        spark, write_tables(tmp_path, patent_docs=releases)
    ).collect()
    segments = {int(row.assignee_id): row.segment for row in rows}
    assert (
        sum(segments[number] == segments[number + 8] for number in range(8)) >= 6
        and len(set(segments.values())) == 8
    )
