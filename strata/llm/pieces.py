"""Pieces and scores of a public SentencePiece vocabulary file."""

from __future__ import annotations

import os

SPACE = "▁"


def load_pieces(model_file: str | None = None) -> list[tuple[str, float]]:
    """Ordinary pieces with their scores; control, unknown and byte pieces are left out.

    ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    import sentencepiece

    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.vocab_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
