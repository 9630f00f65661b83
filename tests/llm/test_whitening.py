import numpy as np
from pyspark.sql import functions as F

from strata.llm import whitening
from strata.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<double>, whitened string"


def brute_force(rows, components=4):
    x = {i: tuple(int(np.floor(256 * c)) for c in v) for i, v in rows}
    fit = np.array(sorted(set(x.values())))
    n, mean = len(fit), fit.mean(axis=0)
    cov = (fit - mean).T @ (fit - mean) / n
    values, vectors = np.linalg.eigh(cov)
    top = np.argsort(values)[::-1][:components]
    sums = [int(s) for s in fit.sum(axis=0)]
    return n, {i: (sum((n * a - s) ** 2 for a, s in zip(v, sums)),
                   (np.array(v) - mean) @ vectors[:, top] / np.sqrt(values[top])) for i, v in x.items()}, values[top] / values.sum()


def test_equals_a_local_decomposition(spark, monkeypatch):
    monkeypatch.setattr(whitening, "ROWS_PER_BLOCK", 16)
    draw = np.random.default_rng(5)
    rows = [(i, (draw.normal(size=6) * [5, 4, 3, 2, 1, 1] + 1).tolist()) for i in range(300)]
    rows += [(1000 + i, rows[7][1]) for i in range(150)]
    odd = [(2000, None), (2001, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (2002, [float("nan")] * 6), (2003, [float("-inf")] * 6)]
    found = whiten(spark.createDataFrame([(*r, "clash") for r in rows + odd], SCHEMA)).collect()
    n, expected, explained = brute_force(rows)
    assert {r["vec_id"] for r in found} == expected.keys() and len(found) == len(rows)
    signs = np.sign(np.array(found[0]["whitened"]) / expected[found[0]["vec_id"]][1])
    for r in found:
        deviation, projected = expected[r["vec_id"]]
        assert (r["n"], r["deviation"]) == (n, deviation)
        assert np.allclose(np.array(r["whitened"]) * signs, projected, atol=1e-9)
        assert np.allclose(r["explained"], explained) and r["identity_error"] < 1e-9


def test_vectors_that_hardly_vary(spark):
    one = whiten(spark.createDataFrame([(1, [0.5, 0.25], None), (None, [0.5, 0.25], None)], SCHEMA)).collect()
    assert [(r["n"], r["deviation"], r["whitened"], r["explained"], r["identity_error"]) for r in one] == [
        (1, 0, [None, None], [0.0, 0.0], None)] * 2
    line = whiten(spark.createDataFrame([(i, [float(i), 0.0, 1.0][:3 - i % 2], None) for i in range(4)], SCHEMA))
    assert {tuple(v is None for v in r["whitened"]) for r in line.collect()} == {(False, False, True)}
    assert whiten(line.select("vec_id", F.lit(None).cast("array<double>").alias("embedding"))).count() == 0
