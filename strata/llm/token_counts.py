"""Token counts of a unigram tokenizer without building the tokens.

An Aho-Corasick automaton over the public vocabulary lists every piece that
ends at each position, and dynamic programming carries only the best score and
its number of pieces. As no piece continues past a space or an unknown line
break, texts are cut there and each distinct chunk is counted once per batch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.pieces import SPACE, load_pieces
from strata.llm.words import hash_spans, text_buffer, text_slices

#: An unknown character scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0


class PieceCounter:
    """Counts the pieces of the best segmentation of a chunk of text."""

    def __init__(self, pieces: list[tuple[str, float]]):
        import ahocorasick

        self.pieces = [(p.replace(SPACE, " "), score) for p, score in pieces]
        if any(" " in p.lstrip(" ") or "\n" in p for p, _ in self.pieces):
            raise ValueError("pieces must not hold a space after other characters, nor a line break")
        self.unknown = min((score for _, score in pieces), default=0.0) - UNKNOWN_PENALTY
        self.matches = ahocorasick.Automaton()
        for piece, score in self.pieces:
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()

    def __getstate__(self):
        return self.pieces

    def __setstate__(self, pieces):
        self.__init__(pieces)

    def count(self, chunk: str) -> int:
        """Number of tokens of a chunk; an unknown character counts one token per UTF-8 byte.

        Of segmentations with equal scores, the one whose last piece is longer
        wins at every position, as in the tokenizer itself. Matches arrive by
        end position, longest first, so a later one has to score more.
        """
        size = len(chunk)
        best, pieces = [0.0] + [-np.inf] * size, [0] * (size + 1)
        done, known = 0, True
        for end, (length, score) in self.matches.iter(chunk):
            end += 1
            while done < end:
                if not known:
                    self._unknown(chunk, best, pieces, done)
                done, known = done + 1, False
            total = best[end - length] + score
            if total > best[end]:
                best[end], pieces[end] = total, pieces[end - length] + 1
            known = known or length == 1
        while True:
            if not known:
                self._unknown(chunk, best, pieces, done)
            if done == size:
                return pieces[size]
            done, known = done + 1, False

    def _unknown(self, chunk: str, best: list[float], pieces: list[int], end: int) -> None:
        """Consider the character before ``end``, which is no piece, as unknown."""
        total = best[end - 1] + self.unknown
        if total > best[end]:
            best[end], pieces[end] = total, pieces[end - 1] + len(chunk[end - 1].encode())

    def count_texts(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text, with the space that the tokenizer puts before it."""
        data, offsets = text_buffer(texts)
        if not len(data):
            return np.zeros(len(texts), dtype=np.int64)
        space, line = data == 0x20, data == 0x0A
        cut = line.copy()
        cut[1:] |= line[:-1] | (space[1:] & ~space[:-1])
        first = offsets[:-1][np.diff(offsets) > 0]
        cut[first] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        leads = np.searchsorted(starts, first)
        keys = hash_spans(data, starts, ends, lower=False)
        keys[leads] += np.uint64(1)
        _, chosen, which = np.unique(keys, return_index=True, return_inverse=True)
        leading = np.zeros(len(starts), dtype=bool)
        leading[leads] = True
        text = data.tobytes()
        counts = np.array([self.count((" " if lead else "") + text[a:b].decode()) for a, b, lead in
                           zip(starts[chosen].tolist(), ends[chosen].tolist(), leading[chosen].tolist())], dtype=np.int64)
        sums = np.concatenate([[0], np.cumsum(counts[which])])
        bounds = np.searchsorted(starts, offsets)
        return sums[bounds[1:]] - sums[bounds[:-1]]


def token_count(text: Column, model_file: str | None = None) -> Column:
    """Tokens of a text column; a null or empty text has none."""
    counter = PieceCounter(load_pieces(model_file))

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        parts = [counter.count_texts(texts.slice(a, b - a)) for a, b in text_slices(texts, 16 << 20)]
        return pa.array(np.concatenate([np.zeros(0, dtype=np.int64), *parts]))

    return count(F.coalesce(text, F.lit("")))


def count_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 model_file: str | None = None) -> DataFrame:
    """One row per input row: its id and n_tokens. Repeated rows and null ids are kept as they are."""
    return docs.select(id_col, token_count(F.col(text_col), model_file).alias("n_tokens"))
