"""Language identification by unigram piece models over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary.
The probability of a word sums over all ways to cut it into pieces (forward
algorithm), and a text's score adds up its words. Piece probabilities are
fitted by expectation maximisation on the words of labelled texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.pieces import SPACE, load_pieces
from strata.llm.sampling import sample_per_group
from strata.llm.words import hash_spans, mix, text_buffer, text_slices, word_bounds

#: Pieces and word parts longer than this many bytes are not used; longer words are cut.
LONGEST_PIECE, LONGEST_WORD = 12, 48
_WIDTHS = (6, 9, 12, 16, 24, LONGEST_WORD + 1)
_STEP = np.uint64(0x9E3779B97F4A7C15 | 1)
_SCALES = np.cumprod(np.full(LONGEST_PIECE + 1, _STEP)) * np.uint64(pow(int(_STEP), -1, 1 << 64))
_CODES = mix(np.arange(1001, 1257, dtype=np.uint64))

#: Bytes of words: ASCII letters and all of non-ASCII characters.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[0x41:0x5B] = LETTERS[0x61:0x7B] = LETTERS[0x80:] = True


class PieceIndex:
    """Finds vocabulary pieces in byte matrices by substring hashes."""

    def __init__(self, pieces: list[bytes]):
        self.size = len(pieces)
        self.longest = max(map(len, pieces))
        keys = np.array([self._hash(p) for p in pieces], dtype=np.uint64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        # first position in ``keys`` of each 20-bit prefix, so a lookup scans a few entries
        self.bucket = np.searchsorted(self.keys, np.arange(1 << 20, dtype=np.uint64) << np.uint64(44)).astype(np.int32)
        self.depth = int(np.diff(np.append(self.bucket, len(keys))).max())
        self.keys = np.append(self.keys, np.zeros(self.depth, dtype=np.uint64))
        self.order = np.append(self.order, np.zeros(self.depth, dtype=np.int64)).astype(np.int32)

    @staticmethod
    def _hash(piece: bytes) -> int:
        value = np.zeros(1, dtype=np.uint64)
        for b in piece:
            value = value * _STEP + _CODES[b]
        return int(mix(value)[0])

    def spans(self, words: np.ndarray):
        """For each span (i, j) of the word matrix: rows where it is a piece, and the piece ids."""
        n, width = words.shape
        sums = np.zeros((width + 1, n), dtype=np.uint64)
        for j in range(width):
            sums[j + 1] = sums[j] * _STEP + _CODES[words[:, j]]
        for j in range(1, width + 1):
            for i in range(j - 1, max(-1, j - 1 - self.longest), -1):
                keys = mix(sums[j] - sums[i] * _SCALES[j - i])
                at = self.bucket[keys >> np.uint64(44)]
                for k in range(self.depth):
                    rows = np.flatnonzero(self.keys[at + k] == keys)
                    if len(rows):
                        yield i, j, rows, self.order[at[rows] + k]


def _word_groups(data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
    """Words as byte matrices of a few fixed widths: (indices, lengths, matrix), each led by a space."""
    lengths = ends - starts + 1
    done = 0
    for width in _WIDTHS:
        group = np.flatnonzero((lengths > done) & (lengths <= width))
        done = width
        if len(group):
            at = starts[group][:, None] + np.arange(-1, width - 1)
            matrix = data[np.clip(at, 0, len(data) - 1)].copy()
            matrix[:, 0] = 0x20
            matrix[np.arange(width) >= lengths[group][:, None]] = 0
            yield group, lengths[group], matrix


def _cut_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = word_bounds(data, offsets, LETTERS)
    parts = -(-(ends - starts) // LONGEST_WORD)
    if len(parts) and parts.max() > 1:
        begin = np.repeat(starts, parts)
        nth = np.arange(len(begin)) - np.repeat(np.cumsum(parts) - parts, parts)
        starts = begin + nth * LONGEST_WORD
        ends = np.minimum(starts + LONGEST_WORD, np.repeat(ends, parts))
    return starts, ends


def fit_pieces(index: PieceIndex, words: list[str], counts: list[int], rounds: int = 4) -> np.ndarray:
    """Probability of each piece, by expectation maximisation over all segmentations of the words."""
    data, offsets = text_buffer(pa.array(words, pa.string()))
    starts, ends = offsets[:-1], offsets[1:]
    weight = np.asarray(counts, dtype=np.float64)
    groups = [(g, n, [*index.spans(m)]) for g, n, m in _word_groups(data, starts, ends)]
    p = np.full(index.size, 1.0 / index.size)
    for _ in range(rounds):
        expected = np.full(index.size, 0.01)
        for group, lengths, spans in groups:
            width = int(lengths.max())
            left, right = np.zeros((width + 1, len(group))), np.zeros((width + 1, len(group)))
            left[0] = 1
            right[lengths, np.arange(len(group))] = 1
            spans = [s for s in spans if s[1] <= width]
            for i, j, rows, ids in spans:
                left[j, rows] += left[i, rows] * p[ids]
            for i, j, rows, ids in sorted(spans, key=lambda s: -s[1]):
                right[i, rows] += p[ids] * right[j, rows]
            per_word = weight[group] / np.maximum(right[0], 1e-300)
            for i, j, rows, ids in spans:
                expected += np.bincount(ids, left[i, rows] * p[ids] * right[j, rows] * per_word[rows], index.size)
        p = expected / expected.sum()
    return p


def score_texts(index: PieceIndex, probabilities: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Log probability of each text in each language: one row per text, one column per language."""
    languages = probabilities.shape[1]
    data, offsets = text_buffer(texts)
    if not len(data):
        return np.zeros((len(texts), languages))
    starts, ends = _cut_words(data, offsets)
    _, first, which = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
    scores = np.zeros((len(first) + 1, languages))
    for group, lengths, matrix in _word_groups(data, starts[first], ends[first]):
        total = np.zeros((matrix.shape[1] + 1, len(group), languages))
        total[0] = 1
        for i, j, rows, ids in index.spans(matrix):
            total[j, rows] += total[i, rows] * probabilities[ids]
        scores[group] = np.log(np.maximum(total[lengths, np.arange(len(group))], 1e-300))
    sums = np.zeros((len(starts) + 1, languages))
    np.cumsum(scores[which], axis=0, out=sums[1:])
    bounds = np.searchsorted(starts, offsets)
    return sums[bounds[1:]] - sums[bounds[:-1]]


def training_words(labelled: DataFrame, most_texts: int, most_words: int) -> DataFrame:
    """The commonest words of each language in a sample of its labelled texts."""
    by_count = Window.partitionBy("lang").orderBy(F.col("count").desc(), "word")
    return (
        sample_per_group(labelled, "lang", "text", most_texts)
        .select("lang", F.explode(F.split(F.lower("text"), r"[^a-z\x{80}-\x{10FFFF}]+")).alias("word"))
        .filter(F.octet_length("word").between(1, LONGEST_WORD))
        .groupBy("lang", "word").count()
        .withColumn("_row", F.row_number().over(by_count)).filter(F.col("_row") <= most_words)
        .select("lang", "word", "count")
    )


class LanguageModel:
    """Piece probabilities of each language; ``predict`` is a column expression."""

    def __init__(self, languages: list[str], index: PieceIndex, probabilities: np.ndarray):
        self.languages, self.index, self.probabilities = languages, index, probabilities

    @classmethod
    def fit(cls, labelled: DataFrame, most_texts: int = 1000, most_words: int = 30000,
            model_file: str | None = None) -> LanguageModel:
        """Fit on the columns ``text`` and ``lang``; rows with a null in either are ignored.

        At most ``most_texts`` texts and ``most_words`` distinct words per
        language are used; they are the only rows gathered on the driver.
        """
        rows = training_words(labelled.select("lang", "text").dropna(), most_texts, most_words).toPandas()
        pieces = {p.replace(SPACE, " ").lower().encode() for p, _ in load_pieces(model_file)}
        pieces = {p for p in pieces if len(p) <= LONGEST_PIECE} | {bytes([b]) for b in range(256)}
        index = PieceIndex(sorted(pieces))
        languages = sorted(rows["lang"].unique())
        columns = [fit_pieces(index, own["word"].tolist(), own["count"].tolist())
                   for own in (rows[rows["lang"] == lang] for lang in languages)]
        return cls(languages, index, np.stack(columns, axis=1) if columns else np.zeros((index.size, 0)))

    def predict(self, text: Column) -> Column:
        """A struct of ``lang`` and ``score`` (its posterior probability) for a text column.

        A null text, one without any letter, or a model without languages gives
        lang ``und`` and score 0. Ties go to the first language in order.
        """
        if not self.languages:
            return F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
        languages = pa.array(self.languages, pa.string())
        index, probabilities = self.index, self.probabilities

        @F.arrow_udf("struct<lang string, score double>")
        def classify(texts: pa.Array) -> pa.Array:
            best, sure = [], []
            for begin, stop in text_slices(texts, 2 << 20):
                logs = score_texts(index, probabilities, pc.utf8_lower(texts.slice(begin, stop - begin)))
                odds = np.exp(logs - logs.max(axis=1, keepdims=True))
                best.append(odds.argmax(axis=1))
                sure.append(odds.max(axis=1) / odds.sum(axis=1))
            names = languages.take(pa.array(np.concatenate([np.zeros(0, dtype=np.int64), *best])))
            return pa.StructArray.from_arrays([names, pa.array(np.concatenate([np.zeros(0), *sure]))], ["lang", "score"])

        known = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
        guess = classify(F.coalesce(text, F.lit("")))
        return F.struct(F.when(known, guess["lang"]).otherwise("und").alias("lang"),
                        F.when(known, guess["score"]).otherwise(0.0).alias("score"))
