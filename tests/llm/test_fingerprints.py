import random

from pyspark.sql import functions as F

from strata.llm import fingerprints
from strata.llm.fingerprints import fingerprint, fingerprint_documents, fingerprint_text, likeness, parse_phrases


def phrases_by_definition(words):
    """LZ78 on a list of words, with phrases as tuples."""
    found, start = set(), 0
    for end in range(1, len(words) + 1):
        if tuple(words[start:end]) not in found:
            found.add(tuple(words[start:end]))
            start = end
    return found


def made_up_text(seed, length=400):
    draw = random.Random(seed)
    return " ".join(draw.choice("abcdefghijkl") * draw.randint(1, 3) for _ in range(length))


def test_phrases_follow_the_definition():
    for seed in range(20):
        text = made_up_text(seed)
        assert {tuple(p.split()) for p in parse_phrases(text)} == phrases_by_definition(text.split())
    assert parse_phrases("字" * 30) == {" 字" + " 字" * i for i in range(7)}
    assert parse_phrases(" \n ") == set()


def test_likeness_equals_the_share_of_common_phrases(spark):
    texts = [made_up_text(1, 30), made_up_text(2, 30), made_up_text(1, 15) + " x y z", "", None, "one"]
    pairs = [(a, b) for a in texts for b in texts]
    signed = spark.createDataFrame(pairs, "a string, b string").select(
        "a", "b", likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("like"))
    for a, b, like in signed.collect():
        p, q = parse_phrases(a or ""), parse_phrases(b or "")
        assert abs(like - (len(p & q) / len(p | q) if p | q else 1.0)) < 1e-12


def test_long_texts_are_estimated_and_read_to_their_end(spark, monkeypatch):
    a = made_up_text(3, 20000)
    rows = [(a, made_up_text(4, 20000)), (a, a[:len(a) // 2] + made_up_text(5, 10000)), (a, a), (a, a + " the end")]
    got = [r[0] for r in spark.createDataFrame(rows, "a string, b string").select(
        likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))).collect()]
    for (x, y), like in zip(rows, got):
        p, q = parse_phrases(x), parse_phrases(y)
        assert abs(like - len(p & q) / len(p | q)) < 0.2
    assert got[2] == 1.0
    monkeypatch.setattr(fingerprints, "DICTIONARY_SPAN", 1000)
    assert (fingerprints.signature(a) != fingerprints.signature(a[:3000])).any()


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b c", "x"), (1, "a b c", "x"), (None, "a  b\nc", "y"), (2, None, "z"), (3, "", "z")],
                                 "doc_id long, text string, fingerprint string")
    rows = fingerprint_documents(docs).withColumn("t", fingerprint_text(F.col("fingerprint"))).collect()
    assert len(rows) == 5 and len({r["t"] for r in rows[:3]}) == 1 and len(rows[0]["t"]) == 48
    assert [r["t"] for r in rows[3:]] == ["", ""]
    assert fingerprint_documents(docs.limit(0)).count() == 0
