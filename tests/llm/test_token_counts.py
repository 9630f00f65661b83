"""Token counts against the public tokenizer library with the same vocabulary."""

import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, normalizers

from strata.llm.pieces import load_pieces
from strata.llm.token_counts import PieceCounter, count_tokens


@pytest.fixture(scope="module")
def pieces():
    return load_pieces()


def reference(pieces):
    vocabulary = [("<unk>", 0.0)] + [(f"<0x{b:02X}>", 0.0) for b in range(256)] + pieces
    tokenizer = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    tokenizer.normalizer = normalizers.Sequence([normalizers.Prepend("▁"), normalizers.Replace(" ", "▁")])
    return tokenizer


def test_counts_equal_the_tokenizer(pieces):
    rng = random.Random(5)
    letters = "aabeehilnorst  .,\n\tÉéß漢🙂͸A1  "
    texts = ["", " ", "  two  spaces ", "Hello world", "a\nb\n\nc ", "x" * 500]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randint(1, 80))) for _ in range(600)]
    tokenizer = reference(pieces)
    expected = [len(tokenizer.encode(t, add_special_tokens=False).ids) if t else 0 for t in texts]
    assert PieceCounter(pieces).count_texts(pa.array(texts)).tolist() == expected


def test_equal_scores_take_the_longer_last_piece():
    counter = PieceCounter([("a", -1.0), ("b", -1.0), ("c", -1.0), ("ab", -2.0), ("bc", -2.0), (" ", -1.0)])
    assert counter.count("ab") == 1
    assert counter.count("abc") == 2


def test_odd_rows(spark, pieces):
    n = len(reference(pieces).encode("Hello", add_special_tokens=False).ids)
    rows = spark.createDataFrame([(1, None, "x"), (None, "", "y"), (2, "Hello", None), (2, "Hello", None)],
                                 "doc_id long, text string, n_tokens string")
    found = sorted(map(tuple, count_tokens(rows).collect()), key=str)
    assert found == [(1, 0), (2, n), (2, n), (None, 0)]
    assert count_tokens(rows.limit(0)).count() == 0
