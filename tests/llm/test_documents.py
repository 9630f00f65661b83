"""Copies, mixing, packing and the language model on small tables with odd rows."""

import itertools
import math

import duckdb
import pytest
from pyspark.sql import functions as F

from strata.llm import exact_dedup, length_buckets, queries, source_mix
from strata.llm.language_id import LanguageModel
from strata.llm.pitman_yor import PitmanYorModel, score_documents
from strata.llm.toxicity import ToxicityModel
from tests.helpers import data_dir

ODD = [(1, None, None), (2, "", "a"), (3, "one", "a"), (3, "one", "a"), (4, "o n\te", None), (5, "x " * 30000, "b")]
SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty and very long texts, a repeated row, and a column named like an output."""
    return spark.createDataFrame(ODD, SCHEMA).withColumn("score", F.lit("x")).withColumn("size", F.lit("y"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_exact_copies_against_sql(spark, scale):
    path = f"{data_dir(scale)}/documents.parquet"
    with duckdb.connect() as con:
        con.execute(f"CREATE VIEW documents AS FROM read_parquet('{path}')")
        expected = con.execute(queries.EXACT_COPIES_SQL).fetchall()
    found = [tuple(r) for r in queries.exact_copies(spark, data_dir(scale)).collect()]
    assert sorted(found) == sorted(expected)


def test_exact_copies_odd_rows(odd):
    found = sorted(map(tuple, exact_dedup.mark_copies(odd).drop("text_sha256").collect()))
    assert found == [(1, 1, 2, True), (2, 1, 2, False), (3, 4, 3, False), (3, 4, 3, False), (4, 4, 3, True), (5, 5, 1, True)]
    assert sorted(r["doc_id"] for r in exact_dedup.drop_copies(odd).collect()) == [1, 4, 5]
    assert exact_dedup.mark_copies(odd.limit(0)).count() == 0


def expected_targets(sizes):
    """Share by weight, cap at three times the size, share the excess again until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = dict(zip(names, itertools.cycle([5, 2, 1])))
    total, capped = sum(sizes.values()), {}
    while True:
        rest = total - sum(capped.values())
        free = [n for n in names if n not in capped]
        share = {n: rest * weight[n] / sum(weight[m] for m in free) for n in free}
        over = [n for n in free if share[n] > 3 * sizes[n]]
        if not over:
            return {**share, **capped}
        capped |= {n: 3 * sizes[n] for n in over}


def test_mix_reaches_targets(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.expr("repeat('word ', cast(1 + id * 7 % 90 as int))").alias("text"),
        F.expr("CASE WHEN id % 3 = 0 THEN 'a' WHEN id % 200 = 1 THEN NULL WHEN id % 5 = 0 THEN 'é' ELSE 'b' END").alias("source"))
    taken = source_mix.take_documents(docs)
    rows = taken.groupBy("source").agg(F.sum("mix_size"), F.sum(F.col("mix_size") * F.col("mix_copies")),
                                       F.min("mix_target"), F.max("mix_copies"), F.min("mix_source_size")).collect()
    target = expected_targets({r[0]: r[1] for r in rows})
    for source, size, words, goal, most, stated in rows:
        assert math.isclose(goal, target[source], rel_tol=1e-9) and stated == size
        assert abs(words - goal) <= 90 and most <= 3
    assert taken.exceptAll(source_mix.take_documents(docs)).count() == 0


def test_mix_odd_rows(odd):
    assert source_mix.take_documents(odd).count() == len(ODD)
    assert source_mix.take_documents(odd.limit(0)).count() == 0
    assert source_mix.mixed_documents(odd).columns == odd.columns


def test_best_boundaries_match_a_full_search():
    lengths, counts = [1, 2, 5, 6, 9, 20, 21], [7, 3, 9, 1, 4, 2, 5]

    def padding(ends):
        return sum(c * (min(e for e in ends if e >= n) - n) for n, c in zip(lengths, counts))

    for buckets in (1, 2, 3, 4, 7, 9):
        best = min(padding((*some, 21)) for k in range(min(buckets, 7)) for some in itertools.combinations(lengths[:-1], k))
        found = length_buckets.best_boundaries(lengths, counts, buckets)
        assert len(found) <= buckets and padding(found) == best


def test_packing_loses_no_word(odd):
    rows = length_buckets.pack_documents(odd, max_length=4096, token_budget=8192).collect()
    sizes = {}
    for r in rows:
        sizes[r["doc_id"]] = sizes.get(r["doc_id"], 0) + r["length"]
        assert r["length"] <= r["bucket_length"]
    assert sizes == {3: 2, 4: 3, 5: 30000}
    batches = {}
    for r in rows:
        batches.setdefault((r["batch"], r["bucket_length"]), []).append(r["slot"])
    assert all(sorted(slots) == list(range(len(slots))) and len(slots) * n <= 8192 for (_, n), slots in batches.items())
    assert length_buckets.pack_documents(odd.limit(0)).count() == 0


def test_language_model_beats_single_words(spark):
    made = spark.createDataFrame([(i, "a b a c a b\nB d") for i in range(40)] + [(99, "c c a")], "doc_id long, text string")
    held = score_documents(made, F.col("doc_id") % 2 == 0)
    sums = held.agg(F.sum("score"), F.sum("base_score"), F.max("train_tokens")).first()
    assert sums[0] > sums[1] and sums[2] == 20 * 9
    unseen = PitmanYorModel.fit(made).score(spark.createDataFrame([(1, "a zzz"), (2, "")], "doc_id long, text string"))
    assert {tuple(r)[:3] for r in unseen.collect()} == {(1, 3, 2), (2, 1, 1)}


def test_language_model_odd_rows(odd):
    found = score_documents(odd, F.col("doc_id") < 4).collect()
    assert sorted(r["doc_id"] for r in found) == [1, 2, 3, 3, 4, 5]
    assert {r["n_tokens"] for r in found if r["doc_id"] < 3} == {1}
    assert all(math.isfinite(r["score"]) for r in found)
    assert score_documents(odd.limit(0), F.lit(True)).count() == 0
    assert score_documents(odd, F.lit(False)).count() == len(ODD)


def test_languages_and_toxicity_on_held_out_documents(spark):
    folder = data_dir("sf0.1")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    languages = queries.document_languages(spark, folder).filter("held_out").join(truth, "doc_id")
    assert languages.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    toxic = queries.toxicity_scores(spark, folder).filter("held_out").join(labels, "doc_id")
    hits, found, real = toxic.agg(F.sum(F.col("predicted") * F.col("toxic")), F.sum("predicted"), F.sum("toxic")).first()
    assert hits / found > 0.9 and hits / real > 0.9


def test_classifiers_on_odd_rows(spark, odd):
    labelled = odd.select("doc_id", "text", F.lit("en").alias("lang"), F.lit(1).alias("toxic"))
    guess = odd.select(LanguageModel.fit(labelled).predict(F.col("text")).alias("g")).select("g.*").collect()
    assert sorted(r["lang"] for r in guess) == ["en"] * 4 + ["und"] * 2
    nothing = LanguageModel.fit(labelled.limit(0))
    assert {r[0] for r in odd.select(nothing.predict(F.col("text"))["lang"]).collect()} == {"und"}
    # one label only: its share is every text's score
    assert {r["score"] for r in ToxicityModel.fit(labelled).score(odd).collect()} == {1.0}
