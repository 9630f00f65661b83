"""Toxicity scores from boosted trees over a few dense text features.

A short list of common insults is joined by words and word beginnings that mark
toxic texts, learned from labels. Features measure how dense its hits are, how close they stand
to second-person words, and how much a text shouts, punctuates or disguises
its words. Gradient-boosted trees turn them into a score, which isotonic
regression calibrates on texts that the trees did not see.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.sampling import sample_per_group
from strata.llm.store import materialize
from strata.llm.words import ALPHANUMERIC, hash_spans, text_buffer, text_slices, word_bounds, word_hash

SECOND_PERSON = ("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos "
                 "tú ti tus usted ustedes vosotros").split()

#: Common insults in English, French, German and Spanish, known before any label is seen.
INSULTS = ("idiot idiots stupid moron loser losers dumb fool jerk ugly trash garbage scum pathetic worthless disgusting "
           "clown imbécile stupide connard crétin abruti dumm blöd dummkopf arschloch trottel idiota estúpido estúpida "
           "imbécil tonto basura").split()

#: Digits and signs that stand for letters in disguised words.
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}

#: Lengths in bytes of the word beginnings that the lexicon may hold.
BEGINNINGS = (4, 5, 6)
NEAR_WORDS = 5

_PLAIN = np.arange(256, dtype=np.uint8)
for _sign, _letter in DISGUISES.items():
    _PLAIN[ord(_sign)] = ord(_letter)
_SECOND = np.array(sorted(word_hash(w) for w in SECOND_PERSON), dtype=np.uint64)
_INSULTS = np.array(sorted(word_hash(w) for w in INSULTS), dtype=np.uint64)


def _among(values: np.ndarray, members: np.ndarray) -> np.ndarray:
    if not len(members):
        return np.zeros(len(values), dtype=bool)
    return members[np.minimum(np.searchsorted(members, values), len(members) - 1)] == values


def _units(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Hashes of the words and of their beginnings (0 where a word is no longer than that)."""
    units = [hash_spans(data, starts, ends)]
    for size in BEGINNINGS:
        stops = np.minimum(starts + size, ends)
        beginning = hash_spans(data, starts, stops) + np.uint64(size)
        beginning[ends <= starts + size] = 0
        units.append(beginning)
    return units


def text_features(texts: pa.Array, lexicon: np.ndarray) -> np.ndarray:
    """One row of features per text; a text without words has zeros."""
    data, offsets = text_buffer(texts)
    out = np.zeros((len(texts), 11))
    if not len(data):
        return out

    def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        return (sums[bounds[1:]] - sums[bounds[:-1]]).astype(np.float64)

    starts, ends = word_bounds(data, offsets, ALPHANUMERIC)
    bounds = np.searchsorted(starts, offsets)
    n_words = np.maximum(np.diff(bounds), 1)
    n_bytes = np.maximum(np.diff(offsets), 1)
    whole, *beginnings = _units(data, starts, ends)
    insult = _among(whole, _INSULTS)
    hit = insult | _among(whole, lexicon)
    for unit in beginnings:
        hit |= _among(unit, lexicon)
    second = np.flatnonzero(_among(whole, _SECOND))
    places = np.flatnonzero(hit)
    after = np.searchsorted(second, places)
    padded = np.concatenate([[-10**9], second, [10**9 + len(starts)]])
    near = np.zeros(len(starts), dtype=bool)
    near[places] = np.minimum(places - padded[after], padded[after + 1] - places) <= NEAR_WORDS
    # The same bytes with disguises undone; words that only then hit the lexicon were disguised.
    plain = _PLAIN[data]
    p_starts, p_ends = word_bounds(plain, offsets, ALPHANUMERIC)
    changed = np.concatenate([[0], np.cumsum(plain != data)])
    touched = changed[p_ends] > changed[p_starts]
    p_starts, p_ends = p_starts[touched], p_ends[touched]
    undone = hash_spans(plain, p_starts, p_ends)
    disguised = _among(undone, lexicon) | _among(undone, _INSULTS)
    p_bounds = np.searchsorted(p_starts, offsets)
    upper = (data >= 0x41) & (data <= 0x5A)
    sign = ~ALPHANUMERIC[data] & (data > 0x20)

    hits = per_text(hit, bounds)
    out[:, 0] = hits / n_words
    out[:, 1] = np.log1p(hits)
    out[:, 2] = per_text(insult, bounds) / n_words
    out[:, 3] = np.log1p(per_text(insult, bounds))
    out[:, 4] = per_text(near, bounds) / np.maximum(hits, 1)
    out[:, 5] = per_text(upper, offsets) / n_bytes
    out[:, 6] = per_text(sign, offsets) / n_bytes
    out[:, 7] = per_text((data == 0x21) | (data == 0x3F), offsets) / n_bytes
    out[:, 8] = per_text(disguised, p_bounds)
    out[:, 9] = np.diff(p_bounds) / n_words
    out[:, 10] = np.log1p(np.diff(bounds))
    return out


def learn_lexicon(labelled: DataFrame, most_units: int = 400) -> np.ndarray:
    """Hashes of the words and beginnings that most surely mark toxic texts.

    Ranked by the lower bound of their log odds between toxic and other texts;
    each text counts a unit once.
    """

    def presence(batches):
        units, toxic = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
        for batch in batches:
            labels = batch.column(1).to_numpy(zero_copy_only=False)
            for a, b in text_slices(batch.column(0)):
                data, offsets = text_buffer(batch.column(0).slice(a, b - a))
                if not len(data):
                    continue
                starts, ends = word_bounds(data, offsets, ALPHANUMERIC)
                owner = np.searchsorted(offsets, starts, side="right").astype(np.uint64)
                for values in _units(data, starts, ends):
                    keep = values != 0
                    _, first = np.unique(values[keep] * np.uint64(0x9E3779B97F4A7C15) + owner[keep], return_index=True)
                    units.append(values[keep][first])
                    toxic.append(labels[a:b][owner[keep][first].astype(np.int64) - 1])
        values, where = np.unique(np.concatenate(units), return_inverse=True)
        positive = np.bincount(where, np.concatenate(toxic), len(values)).astype(np.int64)
        total = np.bincount(where, minlength=len(values))
        yield pa.RecordBatch.from_arrays(
            [pa.array(values.view(np.int64)), pa.array(positive), pa.array(total - positive)], ["unit", "pos", "neg"])

    totals = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    pos, neg = F.col("pos") + 0.5, F.col("neg") + 0.5
    odds = F.log(pos / (totals.get(1, 0) + 1)) - F.log(neg / (totals.get(0, 0) + 1))
    best = (
        labelled.select("text", F.col("toxic").cast("long")).mapInArrow(presence, "unit long, pos long, neg long")
        .groupBy("unit").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")).filter("pos > 2")
        .withColumn("sure", odds - 2 * F.sqrt(1 / pos + 1 / neg)).filter("sure > 1")
        .orderBy(F.col("sure").desc(), "unit").limit(most_units).select("unit")
    )
    return np.sort(np.array([r["unit"] for r in best.collect()], dtype=np.int64).view(np.uint64))


class ToxicityModel:
    """Lexicon, trees and calibration; ``score`` adds a score column to a table."""

    def __init__(self, lexicon: np.ndarray, trees, calibration, constant: float):
        self.lexicon, self.trees, self.calibration, self.constant = lexicon, trees, calibration, constant

    @classmethod
    def fit(cls, labelled: DataFrame, most_rows: int = 6000, seed: int = 7) -> ToxicityModel:
        """Fit on the columns ``text`` and ``toxic`` (0 or 1).

        At most ``most_rows`` different texts of each label are used, chosen by
        a hash of the text. Rows with a null label are ignored. With fewer than ten texts
        of either label, every text gets the share of toxic ones as its score.
        """
        order = Window.partitionBy("toxic").orderBy(F.xxhash64("text"), "text")
        labelled = labelled.select(F.coalesce("text", F.lit("")).alias("text"), "toxic").filter("toxic IN (0, 1)")
        rows = materialize(
            sample_per_group(labelled, "toxic", "text", most_rows, seed)
            .withColumn("_row", F.row_number().over(order)), "toxic-sample")
        totals = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
        if min(totals.get(0, 0), totals.get(1, 0)) < 10:
            return cls(np.zeros(0, dtype=np.uint64), None, None, totals.get(1, 0) / max(1, sum(totals.values())))
        # Features of each half use a lexicon learned from the other half, so that the trees do not
        # trust chance hits; scoring uses the lexicon of all rows.
        lexicon = learn_lexicon(rows)
        halves = [
            own.repartition(8, "_row").select("_row", F.col("toxic").cast("double").alias("toxic"),
                                              cls._features(F.col("text"), learn_lexicon(other)).alias("values"))
            for own, other in ((rows.filter(f"_row % 2 = {i}"), rows.filter(f"_row % 2 <> {i}")) for i in (0, 1))]
        made = materialize(halves[0].unionByName(halves[1]), "toxic-features")
        made = made.withColumn("features", array_to_vector("values"))
        trees = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.2, seed=seed).fit(
            made.filter("_row % 5 <> 0"))
        calibration = IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="calibrated").fit(
            cls._raw(trees, made.filter("_row % 5 = 0")))
        return cls(lexicon, trees, calibration, 0.0)

    @staticmethod
    def _features(text: Column, lexicon: np.ndarray) -> Column:
        @F.arrow_udf("array<double>")
        def features(texts: pa.Array) -> pa.Array:
            parts = [text_features(texts.slice(a, b - a), lexicon) for a, b in text_slices(texts)]
            values = np.concatenate([np.zeros((0, 11)), *parts])
            steps = np.arange(0, values.size + 1, 11, dtype=np.int32)
            return pa.ListArray.from_arrays(pa.array(steps), pa.array(values.ravel()))

        return features(F.coalesce(text, F.lit("")))

    @staticmethod
    def _raw(trees, rows: DataFrame) -> DataFrame:
        return trees.transform(rows).drop("prediction").withColumn("raw", vector_to_array("probability")[1])

    def score(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """One row per input row: its id and a toxicity score from 0 to 1 (null texts count as empty)."""
        if self.trees is None:
            return docs.select(id_col, F.lit(self.constant).alias("score"))
        rows = docs.select(F.col(id_col).alias("_id"), self._features(F.col(text_col), self.lexicon).alias("_values"))
        found = self.calibration.transform(
            self._raw(self.trees, rows.withColumn("features", array_to_vector("_values"))))
        # A small part of the uncalibrated score keeps texts on one calibration step apart.
        score = 0.98 * F.col("calibrated") + 0.02 * F.col("raw")
        return found.select(F.col("_id").alias(id_col), F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0)).alias("score"))
