"""Tests that token counts match SentencePiece's unigram tokenizer and a reference Viterbi search."""

import math
import os

import pytest
from sentencepiece import SentencePieceProcessor

from grantmill.llm import queries
from grantmill.llm.pieces import DEFAULT_MODEL, TOKENIZER_DIR_ENV_VAR, Vocabulary
from grantmill.llm.token_counts import PreTokenTrie, UnigramModel, with_token_counts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    select,
    add_conflicting_columns,
)
from tests.support import assert_rows, get_physical_plan

TINY_VOCABULARY = Vocabulary(
    {" ": 0, "a": 1, "b": 2, "c": 3, "ab": 4, "bc": 5, " a": 6, "abc": 7},
    {
        " ": -2.5,
        "a": -3.5,
        "b": -3.5,
        "c": -3.5,
        "ab": -1.5,
        "bc": -1.5,
        " a": -1.5,
        "abc": -9.5,
    },
    (),
    8,
)


@pytest.fixture(scope="module")
def model():
    return UnigramModel(Vocabulary.load())


def viterbi_token_count(model, text):
    """Count tokens with a Viterbi search over the full text, without pre-tokenization or a trie."""
    text, best = " " + text if text else "", [(0.0, 0)]
    for end in range(1, len(text) + 1):
        candidates = [
            (best[start][0] + model.scores[text[start:end]], best[start][1] + 1)
            for start in range(max(end - 16, 0), end)
            if text[start:end] in model.scores
        ]
        if text[end - 1] not in model.scores:
            candidates.append(
                (
                    best[-1][0] + model.unknown_score,
                    best[-1][1] + len(text[end - 1].encode()),
                )
            )
        best.append(max(candidates, key=lambda candidate: candidate[0]))
    return best[-1][1]


def test_prefers_most_probable_segmentation_over_longest_match():
    trie = PreTokenTrie(UnigramModel(TINY_VOCABULARY))
    assert [trie.insert(pre_token) for pre_token in (" abc", "abc", " a", " a?")] == [
        2,
        2,
        1,
        2,
    ]


def test_shared_prefix_is_scored_once():
    trie = PreTokenTrie(UnigramModel(TINY_VOCABULARY))
    assert [trie.insert(pre_token) for pre_token in (" ab", " abb", " abc")] == [
        2,
        3,
        2,
    ]
    assert trie.nodes == 5


def test_converts_ranks_to_log_probabilities(model):
    assert sum(map(math.exp, model.scores.values())) == pytest.approx(1)
    assert UnigramModel(TINY_VOCABULARY).scores == TINY_VOCABULARY.scores


@pytest.mark.parametrize("trie_bytes", [10, 1_000_000])
def test_edge_case_and_duplicate_texts(spark, model, trie_bytes):
    rows = [*enumerate(EDGE_CASE_TEXTS), (4, "one"), (None, "no id")]
    docs_df = add_conflicting_columns(documents(spark, rows), "n_tokens input_0")
    counts_df = with_token_counts(docs_df, Vocabulary.load(), trie_bytes)
    expected = [
        (doc_id, viterbi_token_count(model, text), "mine") for doc_id, text in rows
    ]
    assert_rows(counts_df.select("doc_id", "n_tokens", "input_0"), expected)


def test_empty_table(spark):
    assert with_token_counts(documents(spark, []), TINY_VOCABULARY).collect() == []


def test_sample_counts_match_sentencepiece(spark, sample_dir, model):
    model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    with open(
        os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_MODEL), "rb"
    ) as model_file:
        unigram_proto = model_pb2.ModelProto.FromString(model_file.read())
    unigram_proto.trainer_spec.model_type = model_pb2.TrainerSpec.UNIGRAM
    for piece in unigram_proto.pieces:
        piece.score = model.scores.get(piece.piece.replace("▁", " "), 0)
    processor = SentencePieceProcessor(model_proto=unigram_proto.SerializeToString())
    rows = select(sample_dir, "SELECT doc_id, text FROM documents")
    counts_df = queries.token_counts(spark, sample_dir)
    assert_rows(
        counts_df.select("doc_id", "n_tokens"),
        [(doc_id, len(processor.encode(text))) for doc_id, text in rows],
    )
    assert (
        "Exchange" not in get_physical_plan(counts_df)
        and get_physical_plan(counts_df).count("in_slices(") == 1
    )
