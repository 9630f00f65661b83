"""Approximate nearest neighbours by an inverted multi-index.

Vectors are cut into two halves, and each half is assigned to its nearest
centroid; a pair of centroids is a cell. A query visits cells in order of the
summed distance of its halves to their centroids, taken from a heap, until it
has seen enough entries, and the entries of those cells are ranked by their
true distance. Equal vectors share one entry, so popular vectors cost nothing
extra, and large cells are compared in blocks of bounded size.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.store import materialize

#: Rows of either side compared at once in one task.
BLOCK_ENTRIES, BLOCK_QUERIES = 32768, 4096


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of every row to every centroid."""
    return np.maximum((rows ** 2).sum(1)[:, None] + (centroids ** 2).sum(1) - 2 * rows @ centroids.T, 0)


def fit_centroids(rows: np.ndarray, count: int, rounds: int = 10, seed: int = 3) -> np.ndarray:
    """Lloyd's k-means over a bounded sample; at most one centroid per distinct row."""
    distinct = np.unique(rows, axis=0)
    rng = np.random.default_rng(seed)
    centroids = distinct[rng.permutation(len(distinct))[:count]].copy()
    for _ in range(rounds):
        nearest = _distances(rows, centroids).argmin(1)
        sizes = np.bincount(nearest, minlength=len(centroids))
        for j in np.flatnonzero(sizes):
            centroids[j] = rows[nearest == j].mean(0)
    return centroids


def visited_cells(left: np.ndarray, right: np.ndarray, counts: np.ndarray, wanted: int) -> list[tuple[int, int]]:
    """Cells in order of summed distance until they hold ``wanted`` entries.

    ``left`` and ``right`` are the query's distances to the centroids of each
    half; a heap yields the pairs in order without forming all of them.
    """
    order_l, order_r = left.argsort(kind="stable"), right.argsort(kind="stable")
    left, right = left[order_l].tolist(), right[order_r].tolist()
    heap, found, held = [(left[0] + right[0], 0, 0)], [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(order_l[i]), int(order_r[j])
        size = int(counts[cell])
        if size:
            found.append(cell)
            held += size
        if j + 1 < len(right):
            heapq.heappush(heap, (left[i] + right[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(left):
            heapq.heappush(heap, (left[i + 1] + right[0], i + 1, 0))
    return found


def needed_share(sample: np.ndarray, left: np.ndarray, right: np.ndarray, k: int, recall: float) -> float:
    """Share of all entries that queries have to see to find ``recall`` of their k nearest.

    Measured on queries drawn from the sample against an exact search of it.
    """
    half = sample.shape[1] // 2
    picked = np.linspace(0, len(sample) - 1, min(200, len(sample))).astype(int)
    to_left, to_right = _distances(sample[:, :half], left), _distances(sample[:, half:], right)
    cells = to_left.argmin(1) * len(right) + to_right.argmin(1)
    counts = np.bincount(cells, minlength=len(left) * len(right))
    seen = []
    for q in picked:
        exact = _distances(sample[q:q + 1], sample)[0]
        exact[q] = np.inf
        nearest = exact.argsort(kind="stable")[:k]
        order = (to_left[q][:, None] + to_right[q]).ravel().argsort(kind="stable")
        upto = np.empty(len(order))
        upto[order] = np.cumsum(counts[order])
        seen.append(upto[cells[nearest]])
    return min(1.0, float(np.quantile(np.concatenate(seen), recall)) / len(sample)) if seen else 1.0


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Id and double vector of the rows that take part: all components finite, not all zero.

    Vectors must have the commonest length of the table (ties: the smaller);
    others take no part. Rows with a null id take no part either.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    bad = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.filter(F.col("id").isNotNull() & F.col("v").isNotNull() & ~bad & F.exists("v", lambda x: x != 0))
    common = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.col("count").desc(), "n").first()
    return rows.filter(F.size("v") == (common["n"] if common else 0))


def _visits(index, counts: np.ndarray, wanted: int) -> Column:
    """For a query vector: per left centroid, the right centroids to visit."""
    left, right = index
    half = left.shape[1]

    def visit(vectors: pa.Array) -> pa.Array:
        rows = _matrix(vectors, half + right.shape[1])
        to_left, to_right = _distances(rows[:, :half], left), _distances(rows[:, half:], right)
        out = []
        for a, b in zip(to_left, to_right):
            cells: dict[int, list[int]] = {}
            for i, j in visited_cells(a, b, counts, wanted):
                cells.setdefault(i, []).append(j)
            out.append([{"l": i, "r": js} for i, js in cells.items()])
        return pa.array(out, pa.list_(pa.struct([("l", pa.int32()), ("r", pa.list_(pa.int32()))])))

    return F.arrow_udf(visit, "array<struct<l int, r array<int>>>")(F.col("v"))


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 10, n_centroids: int = 64,
                       most_sampled: int = 20000, recall: float = 0.95, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The k nearest other rows of each query row: query_id, rank, neighbour_id and distance.

    ``queries`` is a condition on the table that picks the query rows. Distance
    is Euclidean in double precision on the original vectors; ties go to the
    smaller id. The index is fitted on at most ``most_sampled`` rows and holds
    every row; how deep a query searches is set so that ``recall`` of the true
    neighbours is found on the sample. Fewer than k other rows give fewer
    results. Ids are taken to be unique: rows that repeat an id count as
    one neighbour each.
    """
    queried = vectors.select("*", F.coalesce(queries, F.lit(False)).alias("_queried"))
    rows = materialize(usable_vectors(queried, id_col, vector_col), "vectors")
    # One entry per distinct vector; its k + 1 smallest ids are all that any result can show.
    same = Window.partitionBy("v").orderBy("id")
    entries = (rows.withColumn("n", F.row_number().over(same)).filter(F.col("n") <= k + 1)
               .groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    entries = materialize(entries.withColumn("entry", F.element_at("ids", 1)), "distinct-vectors")
    total = entries.count()
    asked = vectors.filter(queries).select(F.col(id_col).cast("long").alias("query_id"))
    empty = "query_id long, rank int, neighbour_id long, distance double"
    if not total:
        return vectors.sparkSession.createDataFrame([], empty)
    sample = np.array([r["v"] for r in entries.orderBy(F.xxhash64("entry"), "entry").limit(most_sampled)
                       .select("v").toLocalIterator()])
    width = sample.shape[1]
    half = width // 2
    left, right = fit_centroids(sample[:, :half], n_centroids), fit_centroids(sample[:, half:], n_centroids)
    wanted = max(k + 1, int(np.ceil(needed_share(sample, left, right, k, recall) * total)))

    @F.arrow_udf("struct<l int, r int>")
    def cell(column: pa.Array) -> pa.Array:
        v = _matrix(column, width)
        return pa.StructArray.from_arrays(
            [pa.array(_distances(v[:, :half], left).argmin(1).astype(np.int32)),
             pa.array(_distances(v[:, half:], right).argmin(1).astype(np.int32))], ["l", "r"])

    entries = materialize(entries.withColumn("cell", cell("v")), "vector-cells")
    counts = np.zeros((len(left), len(right)), dtype=np.int64)
    for r in entries.groupBy("cell").count().collect():  # one row per cell at most
        counts[r["cell"]["l"], r["cell"]["r"]] = r["count"]

    wanted_rows = rows.join(asked, F.col("id") == F.col("query_id")).select("query_id", "v").distinct()
    searches = (wanted_rows.groupBy("v").agg(F.min("query_id").alias("search"))
                .withColumn("visit", F.explode(_visits((left, right), counts, wanted))))
    per_left = counts.sum(1)
    entry_blocks = F.element_at(F.array(*[F.lit(int(-(-n // BLOCK_ENTRIES)) or 1) for n in per_left]), F.col("l") + 1)
    query_blocks = max(1, -(-wanted_rows.count() // BLOCK_QUERIES))
    blocked_entries = (entries.select("entry", "v", F.col("cell.l").alias("l"), F.col("cell.r").alias("r"))
                       .withColumn("eb", F.pmod(F.xxhash64("entry"), entry_blocks).cast("int"))
                       .withColumn("qb", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))))
    blocked_queries = (searches.select("search", "v", F.col("visit.l").alias("l"), F.col("visit.r").alias("cells"))
                       .withColumn("qb", F.pmod(F.xxhash64("search"), F.lit(query_blocks)).cast("int"))
                       .withColumn("eb", F.explode(F.sequence(F.lit(0), entry_blocks - 1))))

    def compare(some: pa.Table, held: pa.Table) -> pa.Table:
        found: list[list] = [[], [], []]
        if len(some) and len(held):
            q, x = _matrix(some["v"], width), _matrix(held["v"], width)
            ids, cells = held["entry"].to_numpy(), held["r"].to_numpy()
            for n, visited in enumerate(some["cells"].to_pylist()):
                near = np.flatnonzero(np.isin(cells, visited))
                exact = np.sqrt(((x[near] - q[n]) ** 2).sum(1))
                best = np.lexsort((ids[near], exact))[:k + 1]
                found[0] += [some["search"][n].as_py()] * len(best)
                found[1] += ids[near][best].tolist()
                found[2] += exact[best].tolist()
        return pa.table([pa.array(found[0], pa.int64()), pa.array(found[1], pa.int64()),
                         pa.array(found[2], pa.float64())], ["search", "entry", "distance"])

    keys = ["l", "eb", "qb"]
    hits = (blocked_queries.groupBy(*keys).cogroup(blocked_entries.groupBy(*keys))
            .applyInArrow(compare, "search long, entry long, distance double"))
    nearest = Window.partitionBy("search").orderBy("distance", "entry")
    hits = hits.withColumn("n", F.row_number().over(nearest)).filter(F.col("n") <= k + 1)
    hits = (hits.join(entries.select("entry", "ids"), "entry")
            .select("search", "distance", F.explode("ids").alias("neighbour_id")))
    # k + 1 per search, as the query's own row is among them
    nearest = Window.partitionBy("search").orderBy("distance", "neighbour_id")
    hits = hits.withColumn("n", F.row_number().over(nearest)).filter(F.col("n") <= k + 1)
    search_of = wanted_rows.join(searches.select("search", F.col("v").alias("sv")).distinct(),
                                 F.col("v") == F.col("sv")).select("query_id", "search")
    ranked = Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    return (search_of.join(hits, "search").filter(F.col("neighbour_id") != F.col("query_id"))
            .withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "neighbour_id", "distance"))
