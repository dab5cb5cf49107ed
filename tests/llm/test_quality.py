"""Tests for quality filtering, with language model scores and text signals checked against Python references."""

import math
import random
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from grantmill.llm import queries
from grantmill.llm.kneser_ney import HashArrays, LanguageModels
from grantmill.llm.quality import evaluate_quality
from grantmill.llm.text_signals import SIGNALS, text_signals
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    prose,
    select,
    add_conflicting_columns,
)
from tests.support import assert_rows

FOREIGN_SYLLABLES = "schw ätz üng ö ß ich".split()


def reference_quality_signals(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, gram in enumerate(ngrams)
        if counts[gram] > 1
        for offset in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def extract_byte_ngrams(text, order):
    data = b"\xfe" * (order - 1) + (text or "").encode() + b"\xff"
    return [data[start : start + order] for start in range(len(data) - order + 1)]


def fit_reference_kneser_ney(texts, order):
    """Return a modified Kneser-Ney probability function for an n-gram's last byte, with singleton n-grams held out."""
    raw_counts = Counter(
        gram[start:]
        for text in texts
        for gram in extract_byte_ngrams(text, order)
        for start in range(order)
    )
    counts, counts_by_context, discounts = (
        Counter(gram for text in texts for gram in extract_byte_ngrams(text, order)),
        {},
        {},
    )
    for length in range(order, 0, -1):
        n = Counter(counts.values())
        discounts[length] = [0, 0.5, 1, 1.5]
        if all(n[k] for k in (1, 2, 3, 4)):
            estimates = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            discounts[length] = (
                [0, *estimates] if min(estimates) > 0 else discounts[length]
            )
        for gram, count in counts.items():
            counts_by_context.setdefault(gram[:-1], Counter())[gram] = count
        counts = Counter(gram[1:] for gram in counts)

    def probability(gram):
        if not gram:
            return 1 / 256
        if not (ngram_counts := counts_by_context.get(gram[:-1])):
            return probability(gram[1:])
        ngram_discounts = Counter(
            {
                key: (
                    1
                    if raw_counts[key] == 1
                    else discounts[len(key)][min(ngram_counts[key], 3)]
                )
                for key in ngram_counts
            }
        )
        return (
            ngram_counts[gram]
            - ngram_discounts[gram]
            + ngram_discounts.total() * probability(gram[1:])
        ) / ngram_counts.total()

    return probability


@given(st.lists(st.none() | st.text() | st.text("a \n|é\x0b", max_size=90), min_size=1))
def test_signals_match_reference_for_arbitrary_text(texts):
    actual = text_signals(pa.array(texts, pa.string())).to_pylist()
    assert [tuple(row.values()) for row in actual] == [
        reference_quality_signals(text) for text in texts
    ]


@pytest.mark.parametrize(
    "grams_per_shard", [1_000_000, 500], ids=["broadcast", "sharded"]
)
def test_scores_match_reference_kneser_ney(spark, grams_per_shard):
    corpus = {
        "en": [prose(seed, 40) for seed in range(12)],
        None: [prose(seed, 20, FOREIGN_SYLLABLES) for seed in range(4)] + [None],
        "xx": ["tiny"],
    }
    train_docs = [(text, lang) for lang, texts in corpus.items() for text in texts]
    eval_docs = [
        ("Never seen: ½", "en"),
        (prose(99, 30), "en"),
        (prose(0, 9), None),
        ("no model", "zz"),
        train_docs[0],
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(train_docs + eval_docs)]
    models = LanguageModels.fit(
        documents(spark, rows[: len(train_docs)]), 4, grams_per_shard
    )
    assert (models.shards > 1) == (grams_per_shard == 500)
    reference_models = defaultdict(
        lambda: fit_reference_kneser_ney([], 4),
        {lang: fit_reference_kneser_ney(corpus[lang], 4) for lang in corpus},
    )
    expected = {
        doc_id: sum(
            math.log(reference_models[lang](gram))
            for gram in extract_byte_ngrams(text, 4)
        )
        for doc_id, text, lang in rows
    }
    scored_rows = models.with_log_probability(documents(spark, rows)).collect()
    assert {row.doc_id: row.log_probability for row in scored_rows} == pytest.approx(
        expected, rel=1e-5
    )


@pytest.mark.parametrize("order", [2, 5])
def test_sharded_scores_match_single_shard_scores(spark, as_if_large, order):
    texts = [
        *EDGE_CASE_TEXTS,
        *[prose(seed, 30) for seed in range(40)],
        *[prose("copy", 30)] * 25,
    ]
    rows = [
        (doc_id % 70 or None, text, [None, "en", "de"][doc_id % 3])
        for doc_id, text in enumerate(texts)
    ]
    corpus_df = add_conflicting_columns(
        documents(spark, rows), "row number block shard lane log_probability"
    )
    unsharded, sharded = (
        LanguageModels.fit(corpus_df, order, size)
        for size in (1_000_000, 20 * order**3)
    )
    assert unsharded.shards == 1 < sharded.shards
    columns = ["doc_id", "text", "lang", "number", "block", "log_probability"]
    expected = [
        tuple(row)
        for row in unsharded.with_log_probability(corpus_df).select(columns).collect()
    ]
    assert_rows(
        sharded.with_log_probability(corpus_df, block_bytes=1_000).select(columns),
        expected,
    )
    assert sharded.with_log_probability(documents(spark, [])).collect() == []


def test_stored_hashes_are_sorted_and_probabilities_sum_to_one(spark):
    [model_row] = LanguageModels.fit(
        documents(spark, [(1, prose(1, 500), "en")]), order=3
    ).arrays.collect()
    model = HashArrays.from_bytes(model_row.hashes, model_row.weights)
    assert (model.hashes[1:] > model.hashes[:-1]).all()
    for context in (b"ba", b"?a", b"??"):
        ngrams = np.arange(256) << 16 | int.from_bytes(context, "little")
        assert np.exp(model.log_probabilities(ngrams, 3)).sum() == pytest.approx(
            1, rel=1e-5
        )


def test_applies_upper_and_lower_thresholds_per_language(spark, as_if_large):
    clean_docs = [(prose(seed, 200), "en") for seed in range(60)] + [
        (prose(7, 200), "en")
    ] * 3
    clean_docs += [(prose(seed, 200, FOREIGN_SYLLABLES), "de") for seed in range(60)]
    # Synthetic texts, intentionally low quality.
    low_quality_docs = {
        -1: (
            "".join(random.Random(0).choices(string.ascii_letters + " " * 9, k=1_000)),
            "en",
        ),
        -2: (prose(100, 200), "de"),
        -3: (prose(101, 200).upper().replace(" ", "!!!! "), "en"),
        -4: (prose(102, 200).replace(" ", " | "), "en"),
    }
    rows = [
        (doc_id, *row)
        for doc_id, row in [*enumerate(clean_docs), *low_quality_docs.items()]
    ]
    rejected_df = (
        evaluate_quality(documents(spark, rows))
        .filter("NOT kept")
        .select("doc_id", "base_failed", "out_of_band")
    )
    reasons = {
        row.doc_id: row.out_of_band.split("_")[1]
        for row in rejected_df.collect()
        if not row.base_failed
    }
    assert (
        reasons == {-1: "high", -2: "high", -3: "low", -4: "low"}
        and rejected_df.count() == 4
    )


@pytest.fixture(scope="module")
def judged(spark):
    # Synthetic texts, intentionally low quality.
    low_quality_texts = [
        "".join(random.Random(0).choices(string.ascii_letters + " " * 9, k=1_000))
    ]
    low_quality_texts += [
        prose(101, 200).upper().replace(" ", "!!!! "),
        prose(102, 200).replace(" ", " | "),
    ]
    texts = low_quality_texts + [prose(seed, 200) for seed in range(60)]
    results = sorted(
        evaluate_quality(documents(spark, list(enumerate(texts))), ["doc_id"]).collect()
    )
    assert [row.doc_id for row in results if not row.kept] == [0, 1, 2]
    return texts, results


@pytest.mark.parametrize("copies", [32, 600], ids=["a third", "nine tenths"])
@pytest.mark.parametrize("changes", [0, 2], ids=["exact", "near"])
def test_large_duplicate_cluster_does_not_change_filter_decisions(
    spark, as_if_large, judged, copies, changes
):
    texts, before = judged
    duplicates = [
        replace_random_words(texts[-1], seed, changes) for seed in range(copies)
    ]
    after = sorted(
        evaluate_quality(
            documents(spark, list(enumerate(texts + duplicates))), ["doc_id"]
        ).collect()
    )
    assert len(after) == len(texts) + copies
    assert [row.kept for row in after[: len(texts)]] == [row.kept for row in before]
    if not changes:
        assert [row[1:] for row in after] == [
            row[1:] for row in before + before[-1:] * copies
        ]


def test_edge_case_and_duplicate_rows(spark):
    repeated = prose(1, 15)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (9, EDGE_CASE_TEXTS[9]),
        (None, prose(2, 19)),
        (None, prose(2, 20)),
    ]
    rows += [
        (20, f"{repeated} {prose(3, 70)} {repeated}"),
        (21, f"{repeated} {prose(3, 69)} {repeated}"),
    ]
    quality_df = evaluate_quality(
        add_conflicting_columns(
            documents(spark, rows), "row kept signals log_probability byte"
        )
    )
    failure_flags = [True] * 9 + [False, False, True, False, False, True]
    expected = [
        (doc_id, *reference_quality_signals(text), failed, "mine")
        for (doc_id, text), failed in zip(rows, failure_flags)
    ]
    assert_rows(quality_df.select("doc_id", *SIGNALS, "base_failed", "row"), expected)
    assert_rows(
        quality_df.filter("kept AND (base_failed OR doc_id = 9)").select("doc_id"),
        [(9,), (9,)],
    )


def test_empty_table(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []


def test_sample_results_agree_with_held_out_labels(spark, sample_dir):
    results_by_id = {
        row.doc_id: row
        for row in queries.perplexity_filter(spark, sample_dir).collect()
    }
    for doc_id, text in select(sample_dir, "SELECT doc_id, text FROM documents"):
        assert tuple(
            results_by_id[doc_id][name] for name in SIGNALS
        ) == reference_quality_signals(text)
    keep_flags_by_label = defaultdict(list)
    for doc_id, label in select(sample_dir, "SELECT doc_id, quality FROM labels"):
        keep_flags_by_label[label].append(results_by_id[doc_id].kept)
    assert (
        np.mean(keep_flags_by_label[1]) >= 0.95
        and np.mean(keep_flags_by_label[0]) <= 0.3
    )
