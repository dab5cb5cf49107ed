"""Tests for each corpus pipeline stage on synthetic data, and for the end-to-end pipeline on the sample dataset."""

from collections import Counter

import pytest

import corpus_pipeline
from grantmill.llm.merge_dropout import decode_documents
from grantmill.llm.pieces import Vocabulary
from grantmill.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    prose,
    select,
    add_conflicting_columns,
)
from tests.support import assert_rows


def run_pipeline_stages(spark, docs_df):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, "unused"))
        results.append(docs_df)
    return results


def test_each_stage_processes_previous_stage_output(spark):
    clean_rows = [
        (doc_id, prose(doc_id, 200), "en", "large" if doc_id % 8 else "small")
        for doc_id in range(100, 180)
    ]
    clean_rows += [
        (None, prose("no id", 200), "en", "small"),
        (9, EDGE_CASE_TEXTS[9], None, "large"),
    ]
    duplicate_rows = [
        clean_rows[0],
        (200, *clean_rows[1][1:]),
        (201, replace_random_words(clean_rows[2][1], 0, 1), "en", None),
    ]
    low_quality_rows = [
        *enumerate(EDGE_CASE_TEXTS[:9]),
        (300, prose(300, 200).replace(" ", " | "), "en", "large"),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, clean_rows + duplicate_rows + low_quality_rows),
        "kept document row digest epoch count reading",
    )
    filtered_df, deduplicated_df, mixed_df, encoded_df = run_pipeline_stages(
        spark, docs_df
    )

    assert (
        filtered_df.columns
        == deduplicated_df.columns
        == mixed_df.columns
        == docs_df.columns
    )
    assert_rows(
        filtered_df.select("doc_id", "text", "lang", "source"),
        clean_rows + duplicate_rows,
    )
    assert_rows(deduplicated_df.select("doc_id", "text", "lang", "source"), clean_rows)
    mixed_rows = mixed_df.select("doc_id", "text", "lang", "source").collect()
    assert (
        set(mixed_rows) <= set(clean_rows)
        and mixed_df.filter("kept != 'mine' OR epoch != 'mine'").isEmpty()
    )
    assert Counter(row.source for row in mixed_rows)["small"] == 4 * 11
    assert_rows(
        decode_documents(encoded_df, Vocabulary.load()).select(
            "doc_id", "text", "lang", "source"
        ),
        mixed_rows,
    )
    assert encoded_df.select("token_ids").distinct().count() == len(mixed_rows)


@pytest.mark.parametrize(
    "stage", corpus_pipeline.STAGES[2:], ids=lambda stage: stage[0]
)
def test_downstream_stages_accept_unfiltered_rows(spark, stage):
    rows = [*enumerate(EDGE_CASE_TEXTS[:8]), (4, "one"), (None, None)]
    result_df = stage[1](spark, documents(spark, rows), "unused").filter("doc_id >= 4")
    assert_rows(result_df.select("doc_id"), [(4,), (4,), (5,), (6,), (7,)])


def test_empty_table(spark):
    assert [
        result_df.collect()
        for result_df in run_pipeline_stages(spark, documents(spark, []))
    ] == [[]] * 4


def test_sample_output_decodes_to_deduplicated_input_texts(spark, sample_dir):
    decoded_df = decode_documents(
        corpus_pipeline.run(spark, sample_dir), Vocabulary.load()
    )
    texts_by_id = dict(decoded_df.select("doc_id", "text").collect())
    input_rows = select(sample_dir, "SELECT doc_id, text FROM documents")
    assert (
        texts_by_id.items() <= set(input_rows)
        and len(set(texts_by_id.values())) == len(texts_by_id) > len(input_rows) / 2
    )
