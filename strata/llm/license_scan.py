"""Licence statements in texts, found by an exact set-similarity join.

The blocks are windows of consecutive words, a little longer than the template
they are compared with, wherever the lines break. A block matches a template
when it holds at least a given share of the template's distinct words, among
them every word that tells the template from notices of other licences.
Template words are ordered by how often they occur in the whole corpus, rarest
first; a block can only match if it holds one of the first few words in that
order (prefix filter), has enough words (length filter), and can still reach
the share with the words that are left after those seen (positional filter).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.words import ALPHANUMERIC, hash_words, text_slices, word_hash

#: Public licence notices by label; several notices may share one label.
TEMPLATES: list[tuple[str, str]] = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("lgpl", "under the terms of the GNU Lesser General Public License"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
]

#: Phrases that count wherever their words stand one after another.
PHRASES: list[tuple[str, str]] = [
    ("cc-by", "cc by"), ("gpl", "general public license"), ("reserved", "all rights reserved")]

#: Words that tell one licence from another; a template that has them is not found without them.
TELLING = "2 apache attribution general gnu lesser mit mozilla nc sa"

#: Words of a block for each word of the template, which leaves room for a few inserted words.
SLACK = 1.25

RESULT = ("struct<n_words long, n_base long, first_word long, last_word long, "
          "base_labels string, labels string, score double>")


def _words(text: str) -> list[int]:
    return hash_words(pa.array([text]), ALPHANUMERIC)[0].tolist()


def word_frequencies(docs: DataFrame, text_col: str, templates: list[tuple[str, str]]) -> dict[int, int]:
    """How often each template word occurs in the whole corpus (at most one entry per template word)."""
    wanted = np.array(sorted({w for _, text in templates for w in _words(text)}), dtype=np.uint64)

    def count(batches):
        total = np.zeros(len(wanted), dtype=np.int64)
        for batch in batches:
            for a, b in text_slices(batch.column(0)):
                words = hash_words(batch.column(0).slice(a, b - a), ALPHANUMERIC)[0]
                at = np.minimum(np.searchsorted(wanted, words), len(wanted) - 1)
                total += np.bincount(at[wanted[at] == words], minlength=len(wanted))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(wanted))), pa.array(total)], ["word", "n"])

    rows = docs.select(text_col).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    found = {r["word"]: r["n"] for r in rows.collect()}
    return {int(w): found.get(i, 0) for i, w in enumerate(wanted)}


class TemplateIndex:
    """Templates as word lists in global frequency order, with the prefix that every match must touch."""

    def __init__(self, templates: list[tuple[str, str]], frequencies: dict[int, int], threshold: float):
        self.labels = [label for label, _ in templates]
        self.widths = [int(np.ceil(SLACK * len(_words(text)))) for _, text in templates]
        self.words = [sorted(set(_words(text)), key=lambda w: (frequencies.get(w, 0), w)) for _, text in templates]
        self.needed = [int(np.ceil(threshold * len(words) - 1e-9)) for words in self.words]
        self.prefixes = [words[:len(words) - needed + 1] for words, needed in zip(self.words, self.needed)]
        self.telling = set(_words(TELLING))
        self.vocabulary = np.array(sorted({w for words in self.words for w in words}), dtype=np.uint64)

    def matches(self, words: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, float]]:
        """(text, template, highest containment) of all that reach the threshold."""
        if not len(words) or not len(self.vocabulary):
            return []
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        hits = np.flatnonzero(self.vocabulary[at] == words)
        hits = hits[np.argsort(at[hits], kind="stable")]
        bounds = np.searchsorted(at[hits], np.arange(len(self.vocabulary) + 1))
        places = {w: hits[bounds[i]:bounds[i + 1]] for i, w in enumerate(self.vocabulary.tolist())}
        found = []
        for t, own in enumerate(self.words):
            touched = np.concatenate([np.zeros(0, dtype=np.int64), *(places[w] for w in self.prefixes[t])])
            if not len(touched):
                continue
            first = np.maximum(touched - self.widths[t] + 1, 0)
            open_windows = np.bincount(first, minlength=len(words) + 1) - np.bincount(touched + 1, minlength=len(words) + 1)
            begin = np.flatnonzero(np.cumsum(open_windows))
            text = np.searchsorted(offsets, begin, side="right") - 1
            stop = np.minimum(begin + self.widths[t], offsets[text + 1])
            shared = np.zeros(len(begin), dtype=np.int64)
            keep = stop - begin >= self.needed[t]
            for seen, word in enumerate(own, 1):
                begin, stop, text, shared = begin[keep], stop[keep], text[keep], shared[keep]
                following = np.append(places[word], len(words))[np.searchsorted(places[word], begin)]
                shared += following < stop
                keep = shared + len(own) - seen >= self.needed[t]
                if word in self.telling:
                    keep &= following < stop
            best = np.zeros(len(offsets) - 1, dtype=np.int64)
            np.maximum.at(best, text[keep], shared[keep])
            found += [(i, t, int(best[i]) / len(own)) for i in np.flatnonzero(best).tolist()]
        return found


def _phrase_starts(words: np.ndarray, offsets: np.ndarray, phrase: str) -> np.ndarray:
    """Positions where the phrase's words stand one after another inside one text."""
    wanted = [word_hash(w) for w in phrase.split()]
    found = np.flatnonzero(words == np.uint64(wanted[0]))
    for step, word in enumerate(wanted[1:], 1):
        found = found[found + step < len(words)]
        found = found[words[found + step] == np.uint64(word)]
    text = np.searchsorted(offsets, found, side="right")
    return found[text == np.searchsorted(offsets, found + len(wanted) - 1, side="right")]


def license_report(docs: DataFrame, text_col: str = "text", templates: list[tuple[str, str]] | None = None,
                   threshold: float = 0.8) -> Column:
    """A struct column with the licence statements of each text of ``docs``.

    n_words: words of the text; n_base: places of the fixed phrases; first_word
    and last_word: their smallest and largest start, null without any;
    base_labels: labels of those phrases; labels: those and the labels of all
    templates found, comma-joined in order; score: the highest share of a
    template's words found in one block, 1 when a phrase occurs, else 0. Null
    and empty texts have no words.
    """
    templates = TEMPLATES if templates is None else templates
    index = TemplateIndex(templates, word_frequencies(docs, text_col, templates), threshold)

    @F.arrow_udf(RESULT)
    def scan(texts: pa.Array) -> pa.Array:
        rows = []
        for a, b in text_slices(texts):
            words, offsets = hash_words(texts.slice(a, b - a), ALPHANUMERIC)
            part = [[n, 0, None, None, set(), set(), 0.0] for n in np.diff(offsets).tolist()]
            for label, phrase in PHRASES:
                starts = _phrase_starts(words, offsets, phrase)
                owners = np.searchsorted(offsets, starts, side="right") - 1
                for owner, place in zip(owners.tolist(), (starts - offsets[owners]).tolist()):
                    row = part[owner]
                    row[1] += 1
                    row[2] = place if row[2] is None else min(row[2], place)
                    row[3] = place if row[3] is None else max(row[3], place)
                    row[4].add(label)
                    row[6] = 1.0
            for text, t, share in index.matches(words, offsets):
                row = part[text]
                row[5].add(index.labels[t])
                row[6] = max(row[6], share)
            rows += part
        columns = list(zip(*rows)) if rows else [[]] * 7
        columns[5] = [",".join(sorted(base | more)) for base, more in zip(columns[4], columns[5])]
        columns[4] = [",".join(sorted(base)) for base in columns[4]]
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return scan(F.coalesce(F.col(text_col), F.lit("")))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One row per input row: its id and the fields of ``license_report``."""
    return docs.select(id_col, license_report(docs, text_col, **options).alias("_found")).select(id_col, "_found.*")
