"""Vectorised word splitting and hashing over Arrow string columns.

Word operators in this package compare words by a 64-bit hash. The hash of a
word is a polynomial over random 64-bit byte codes, computed for a whole batch
with prefix sums, so no Python object is made per word. Memory per batch is a
few bytes for each byte of text plus one fixed block, however long a text or a
single word is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BLOCK = 1 << 17
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1

WHITESPACE = bytes([0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])

#: Bytes that belong to words when words are separated by white space only.
NON_SPACE = np.ones(256, dtype=bool)
NON_SPACE[list(WHITESPACE)] = False

#: Bytes that belong to words made of ASCII letters and digits or any non-ASCII character.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x41:0x5B] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x80:] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijective finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int) -> np.ndarray:
    steps = np.full(_BLOCK, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_INVERSE = pow(_BASE, -1, 1 << 64)
_POW, _INV = _powers(_BASE), _powers(_INVERSE)
_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[0x41:0x5B] = _CODES[0x61:0x7B]


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the n+1 offsets of its values (null: empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if len(texts) == 0 or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end positions of all words; a word never reaches into the next text."""
    inside = word_bytes[data]
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    cuts = offsets[:-1][np.diff(offsets) > 0]
    before[cuts] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1:] = False
    after[:-1] = inside[1:]
    after[cuts[1:] - 1] = False
    return starts, np.flatnonzero(inside & ~after) + 1


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """64-bit hash of each byte span, with ASCII letters taken in lower case if asked."""
    codes = _LOWER_CODES if lower else _CODES
    at_start, at_end = np.zeros(len(starts), dtype=np.uint64), np.zeros(len(ends), dtype=np.uint64)
    unscale = np.zeros(len(starts), dtype=np.uint64)
    total, scale, inverse = np.uint64(0), 1, 1
    s0 = e0 = 0
    for begin in range(0, len(data), _BLOCK):
        part = data[begin:begin + _BLOCK]
        sums = np.empty(len(part) + 1, dtype=np.uint64)
        sums[0] = 0
        np.cumsum(codes[part] * _POW[:len(part)], out=sums[1:])
        sums *= np.uint64(scale)
        sums += total
        s1 = np.searchsorted(starts, begin + len(part))
        e1 = np.searchsorted(ends, begin + len(part), side="right")
        at_start[s0:s1] = sums[starts[s0:s1] - begin]
        unscale[s0:s1] = _INV[starts[s0:s1] - begin] * np.uint64(inverse)
        at_end[e0:e1] = sums[ends[e0:e1] - begin]
        s0, e0, total = s1, e1, sums[-1]
        scale = scale * pow(_BASE, _BLOCK, 1 << 64) & _MASK
        inverse = inverse * pow(_INVERSE, _BLOCK, 1 << 64) & _MASK
    return mix((at_end - at_start) * unscale + (ends - starts).astype(np.uint64))


def hash_words(texts: pa.Array, word_bytes: np.ndarray = NON_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-cased words, and the n+1 word offsets of the texts."""
    data, offsets = text_buffer(texts)
    if not len(data):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    starts, ends = word_bounds(data, offsets, word_bytes)
    return hash_spans(data, starts, ends), np.searchsorted(starts, offsets)


def word_hash(word: str) -> int:
    """The hash that ``hash_words`` gives a single word."""
    data = np.frombuffer(word.encode(), dtype=np.uint8)
    return int(hash_spans(data, np.array([0]), np.array([len(data)]))[0])


def text_slices(texts: pa.Array, most_bytes: int = 1 << 20):
    """Row ranges (start, stop) of a string column holding about ``most_bytes`` each.

    A longer text gets a range of its own, so working memory follows the range
    or the longest text, not the batch.
    """
    data, offsets = text_buffer(texts)
    begin = 0
    while begin < len(texts):
        stop = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + most_bytes, side="right")) - 1)
        yield begin, stop
        begin = stop


def shingles(words: np.ndarray, offsets: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words in each text, with n+1 offsets.

    A text with fewer words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    counts = np.diff(offsets)
    runs = np.maximum(counts - width + 1, 0)
    if len(words) >= width:
        rolled = np.zeros(len(words) - width + 1, dtype=np.uint64)
        for j in range(width):
            rolled = rolled * np.uint64(_BASE) + words[j:len(words) - width + 1 + j]
    else:
        rolled = np.zeros(0, dtype=np.uint64)
    short = np.flatnonzero((counts > 0) & (counts < width))
    sizes = runs.copy()
    sizes[short] = 1
    out_offsets = np.concatenate([[0], np.cumsum(sizes)])
    out = np.empty(out_offsets[-1], dtype=np.uint64)
    full = np.repeat(runs > 0, sizes)
    inside = np.arange(len(out)) - np.repeat(out_offsets[:-1], sizes) + np.repeat(offsets[:-1], sizes)
    out[full] = mix(rolled[inside[full]] + np.uint64(width))
    for i in short:
        value = 0
        for w in words[offsets[i]:offsets[i + 1]].tolist():
            value = (value * _BASE + w) & _MASK
        out[out_offsets[i]] = mix(np.array([value + int(counts[i]) & _MASK], dtype=np.uint64))[0]
    return out, out_offsets
