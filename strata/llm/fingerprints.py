"""Lempel-Ziv fingerprints: texts are alike when they compress with the same phrases.

Each text is parsed as LZ78 does: the next phrase is the shortest run of
words not met before. The phrases are hashed, and the smallest hashes are the
text's signature. The share of common values among the smallest of two
signatures estimates how much of their phrase sets the texts share.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hashes in a signature; the likeness of two large phrase sets has a standard error of at most 0.0625.
SIGNATURE_SIZE = 64
#: Longer words are read character by character, so that scripts without spaces are parsed too.
LONGEST_WORD = 24
#: A new dictionary starts after this many characters, which bounds memory for very long texts.
DICTIONARY_SPAN = 1 << 22


def parse_phrases(text: str) -> set[str]:
    """The LZ78 phrases of a text, each as its words with a space before every one."""
    words = text.split()
    if max(map(len, words), default=0) > LONGEST_WORD:
        words = [part for word in words for part in ((word,) if len(word) <= LONGEST_WORD else word)]
    phrases, phrase = set(), ""
    for word in words:
        phrase = f"{phrase} {word}"
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = ""
    return phrases


def signature(text: str, size: int = SIGNATURE_SIZE) -> np.ndarray:
    """The ``size`` smallest distinct phrase hashes of a text, ascending; fewer if it has fewer phrases."""
    least = np.zeros(0, dtype=np.uint64)
    for start in range(0, len(text), DICTIONARY_SPAN):
        phrases = parse_phrases(text[start:start + DICTIONARY_SPAN])
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, phrases), np.uint64, len(phrases))
        if len(hashes) > size:
            hashes = np.partition(hashes, size - 1)[:size]
        least = np.unique(np.concatenate([least, hashes]))[:size]
    return least


def fingerprint(text: Column, size: int = SIGNATURE_SIZE) -> Column:
    """The signature of a text column as ascending longs; empty for a null, empty or blank text."""

    @F.arrow_udf("array<long>")
    def sign(texts: pa.Array) -> pa.Array:
        # Half the range, so that signed and unsigned order agree.
        found = [signature(t.as_py(), size) >> np.uint64(1) for t in texts]
        offsets = np.concatenate([[0], np.cumsum([len(f) for f in found])]).astype(np.int32)
        values = np.concatenate([np.zeros(0, dtype=np.uint64), *found]).astype(np.int64)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))

    return sign(F.coalesce(text, F.lit("")))


def likeness(a: Column, b: Column, size: int = SIGNATURE_SIZE) -> Column:
    """Estimated share of the phrases of two texts that both have, from their fingerprints: 0 to 1.

    It is exact while both texts together have at most ``size`` phrases. Two
    texts without phrases are alike; one without and one with phrases are not.
    """
    least = F.slice(F.array_sort(F.array_union(a, b)), 1, size)
    both = F.size(F.array_intersect(least, F.array_intersect(a, b)))
    return F.when(F.size(least) == 0, F.lit(1.0)).otherwise(both / F.size(least))


def fingerprint_text(signature_: Column) -> Column:
    """A fingerprint as text: its values in hexadecimal, 16 digits each."""
    return F.array_join(F.transform(signature_, lambda v: F.lpad(F.lower(F.hex(v)), 16, "0")), "")


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id and the fingerprint of its whole text.

    Equal texts have equal fingerprints, as have texts that differ in white
    space only. Repeated rows and missing ids are kept as they are, other
    columns are ignored, and an empty table gives an empty result.
    """
    return docs.select(id_col, fingerprint(F.col(text_col)).alias("fingerprint"))
