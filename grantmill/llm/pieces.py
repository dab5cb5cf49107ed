"""Load the vocabulary from a SentencePiece model file."""

from __future__ import annotations

import os
from dataclasses import dataclass

from sentencepiece import SentencePieceProcessor

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"


@dataclass(frozen=True)
class Vocabulary:
    """SentencePiece vocabulary with whitespace markers replaced by spaces, so a literal marker matches no piece."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: tuple[int, ...]
    size: int

    @classmethod
    def load(cls, model_file: str | None = None) -> Vocabulary:
        """Load the non-special pieces and, if the model has them, the ids of the 256 byte-fallback pieces.

        If `model_file` is omitted, loads the default model from the directory set in the TOKENIZER_DIR env var.
        """
        if model_file is None:
            if TOKENIZER_DIR_ENV_VAR not in os.environ:
                raise ValueError(
                    f"name a SentencePiece model file, or set {TOKENIZER_DIR_ENV_VAR}"
                )
            model_file = os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_MODEL)
        model = SentencePieceProcessor(model_file=model_file)
        all_ids = range(model.vocab_size())
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = {
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
            for piece_id in all_ids
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        scores = {piece: model.get_score(piece_id) for piece, piece_id in ids.items()}
        return cls(
            ids,
            scores,
            tuple(sorted(filter(model.is_byte, all_ids), key=model.id_to_piece)),
            len(all_ids),
        )
