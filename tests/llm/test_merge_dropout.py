"""Tests for BPE-dropout: parity with SentencePiece and a naive reference implementation, plus round trips."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from grantmill.llm import queries
from grantmill.llm.arrays import GOLDEN_GAMMA, mix
from grantmill.llm.merge_dropout import PieceCodec, decode_documents, encode_documents
from grantmill.llm.pieces import DEFAULT_MODEL, TOKENIZER_DIR_ENV_VAR, Vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    create_df_from_tuples,
    select,
    add_conflicting_columns,
)
from tests.support import assert_rows, get_physical_plan


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def codec(vocabulary):
    return PieceCodec(vocabulary)


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_MODEL)
    )


def encode(codec, texts, dropout, key=0):
    return codec.encode(pa.array(texts, pa.string()), np.full(len(texts), key), dropout)


def reference_bpe_dropout(vocabulary, text, key, dropout):
    """Repeatedly merge the highest-scoring pair not skipped by hash-based dropout, rescanning the text each time."""
    symbols = list(enumerate(" " + text))

    def is_merge_allowed(position, piece):
        hash_input = (
            key + position * int(GOLDEN_GAMMA) + vocabulary.ids[piece]
        ) % 2**64
        return int(mix(np.array([hash_input], np.uint64))[0]) >= dropout * 2**64

    while candidates := [
        (-vocabulary.scores[left + right], index)
        for index, ((position, left), (_, right)) in enumerate(
            zip(symbols, symbols[1:])
        )
        if left + right in vocabulary.ids and is_merge_allowed(position, left + right)
    ]:
        _, index = min(candidates)
        symbols[index : index + 2] = [
            (symbols[index][0], symbols[index][1] + symbols[index + 1][1])
        ]
    return [vocabulary.ids[piece] for _, piece in symbols]


def test_token_ids_match_sentencepiece_without_dropout(codec, processor, sample_dir):
    texts = [text for (text,) in select(sample_dir, "SELECT text FROM documents")]
    texts += [text.replace("▁", "_") for text in EDGE_CASE_TEXTS[1:]] + [
        " " * 200 + "x",
        "the" * 50,
    ]
    assert encode(codec, texts, 0).to_pylist() == processor.encode(texts)


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1])
def test_short_and_long_spans_match_reference(codec, vocabulary, dropout):
    texts = [
        prose(1, 30),
        prose(2, 30).replace(" ", ""),
        "a" * 70,
        " " * 20 + "internationalisation",
    ]
    expected = [reference_bpe_dropout(vocabulary, text, 77, dropout) for text in texts]
    assert encode(codec, texts, dropout, key=77).to_pylist() == expected


def test_merges_are_skipped_at_dropout_rate(codec):
    lengths = (
        codec.encode(pa.array(["a"] * 20_000), np.arange(20_000), 0.1)
        .value_lengths()
        .to_numpy()
    )
    assert (lengths == 2).mean() == pytest.approx(0.1, abs=0.01)


@settings(deadline=None)
@given(st.lists(st.none() | st.text() | st.text(" ▁\nabt")), st.floats(0, 1))
def test_round_trips_arbitrary_text(codec, processor, texts, dropout):
    token_ids = encode(codec, texts, dropout)
    assert codec.decode(token_ids).to_pylist() == texts
    assert [processor.decode(ids) for ids in token_ids.to_pylist() if ids] == [
        text for text in texts if text
    ]


def test_round_trips_edge_case_and_duplicate_rows(spark, vocabulary):
    rows = [*enumerate(EDGE_CASE_TEXTS), (4, "one"), (None, "no id")]
    encoded_df = encode_documents(
        add_conflicting_columns(documents(spark, rows), "row key token_ids"), vocabulary
    )
    decoded_df = decode_documents(encoded_df, vocabulary).select(
        "doc_id", "text", "lossless", "row", "key"
    )
    assert_rows(decoded_df, [(*row, True, "mine", "mine") for row in rows])


def test_segmentations_depend_on_seed_and_key_but_not_partitioning(spark, vocabulary):
    duplicates_df = documents(spark, [(doc_id, prose(0, 100)) for doc_id in range(4)])

    def collect_segmentations(df, seed):
        return {
            row.doc_id: tuple(row.token_ids)
            for row in encode_documents(df, vocabulary, seed=seed).collect()
        }

    baseline = collect_segmentations(duplicates_df, 0)
    assert collect_segmentations(duplicates_df.repartition(3), 0) == baseline
    assert (
        len({*baseline.values(), *collect_segmentations(duplicates_df, 1).values()})
        == 8
    )


def test_decoding_skips_control_and_invalid_token_ids(spark, vocabulary):
    df = create_df_from_tuples(
        spark,
        [([1, vocabulary.ids[" a"], None, -5, 10**6, vocabulary.byte_ids[0xC3], 2],)],
        "token_ids array<int>",
    )
    assert decode_documents(df, vocabulary).first().text == "a�"


def test_empty_table(spark, vocabulary):
    assert encode_documents(documents(spark, []), vocabulary).collect() == []


def test_rejects_model_without_byte_fallback():
    with pytest.raises(ValueError, match="byte fallback"):
        PieceCodec(Vocabulary({"a": 0}, {"a": -1.0}, (), 1))


def test_sentencepiece_decodes_encoded_sample(spark, sample_dir, processor):
    encoded_df = queries.piece_encoding(spark, sample_dir)
    decoded = {
        row["doc_id"]: processor.decode(row["token_ids"])
        for row in encoded_df.toArrow().to_pylist()
    }
    assert decoded == dict(select(sample_dir, "SELECT doc_id, text FROM documents"))
    assert "Exchange" not in get_physical_plan(encoded_df)
