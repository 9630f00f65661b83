import numpy as np
from pyspark.sql import functions as F

from strata.llm.nearest import nearest_neighbours, visited_cells


def brute_force(rows, k):
    rows = [(i, np.array(v, dtype=np.float64)) for i, v in rows
            if v is not None and None not in v and np.isfinite(v).all() and np.any(v)]
    out = {}
    for i, q in rows:
        if i % 10 == 0:
            near = sorted((float(np.sqrt(((v - q) ** 2).sum())), j) for j, v in rows if j != i)[:k]
            out[i] = near
    return out


def found(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append((r["distance"], r["neighbour_id"]))
        assert r["rank"] == len(out[r["query_id"]])
    return out


def test_small_tables_with_ties_copies_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.integers(-1, 2, 4).astype(float).tolist()) for i in range(120)]
    rows += [(i, [1.0, 1.0, 0.0, 0.0]) for i in range(200, 260)]
    rows += [(300, None), (310, [0.0] * 4), (320, [1.0, float("nan"), 0.0, 1.0]), (330, [1.0, None, 0.0, 1.0]),
             (340, [float("inf")] * 4)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("distance", F.lit("x"))
    result = found(nearest_neighbours(table, F.col("vec_id") % 10 == 0, k=5, n_centroids=4, recall=1.0))
    expected = brute_force(rows, 5)
    assert result.keys() == expected.keys()
    for q in expected:
        assert np.allclose([d for d, _ in result[q]], [d for d, _ in expected[q]]) and \
            [i for _, i in result[q]] == [i for _, i in expected[q]]


def test_fewer_rows_than_asked_for_and_none(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0])], "vec_id long, embedding array<double>")
    assert found(nearest_neighbours(table, F.col("vec_id") == 0)).keys() == {0}
    assert nearest_neighbours(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_cells_come_in_order_of_summed_distance():
    rng = np.random.default_rng(2)
    left, right = rng.random(6), rng.random(5)
    counts = np.ones((6, 5), dtype=int)
    order = [left[i] + right[j] for i, j in visited_cells(left, right, counts, 30)]
    assert len(order) == 30 and order == sorted(order)


def test_recall_on_structureless_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=16).tolist()) for i in range(1500)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    result = found(nearest_neighbours(table, F.col("vec_id") % 10 == 0, n_centroids=16))
    expected = brute_force([(i, np.float32(v).astype(float).tolist()) for i, v in rows], 10)
    hits = sum(len({i for _, i in result[q]} & {i for _, i in expected[q]}) for q in expected)
    assert hits / (10 * len(expected)) >= 0.9
