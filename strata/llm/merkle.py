"""Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows are the leaves of one tree per source, and the sources' roots are the
leaves of a last tree. On every level each node sends its digest to the
computed indices of its siblings, and an equijoin brings every node the
digests around it: with two children per parent the sibling's index is the
node's own with the last bit flipped, otherwise the slots of the run are
shifted by 1, 2 and so on. The node in slot zero then emits the parent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.numbering import number_rows
from strata.llm.store import materialize

#: Children of one parent.
FANOUT = 16
_NODE = ["tree", "idx", "size", "digest"]
_EMPTY_PATH = "array<struct<before: binary, after: binary>>"


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 over the values: each as its length in bytes, a colon and its text, or ``-`` if null."""
    parts = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")),
                        F.lit("-")) for v in values]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def hex_text(digest: Column) -> Column:
    """Digests as lowercase hexadecimal text."""
    return F.lower(F.hex(digest))


def _combined(digests: Column) -> Column:
    """The digest of several digests, joined as hexadecimal text."""
    return F.unhex(F.sha2(hex_text(digests), 256))


def _joined(near: Column, keep) -> Column:
    """The digests of the siblings that ``keep`` accepts by slot, one after the other."""
    return F.aggregate(F.filter(near, lambda n: keep(n["slot"])), F.lit(b""), lambda out, n: F.concat(out, n["digest"]))


def _with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """Nodes with the digests before and after them among their parent's children."""
    slot = F.col("idx") % fanout
    sent = (
        nodes.select("tree", "idx", "size", slot.cast("int").alias("slot"), "digest",
                     F.explode(F.sequence(F.lit(1), F.lit(fanout - 1))).alias("shift"))
        .select("tree", (F.col("idx") - F.col("slot") + (F.col("slot") + F.col("shift")) % fanout).alias("to"),
                "size", "slot", "digest")
        .filter("to < size")
        .groupBy(F.col("tree").alias("to_tree"), "to")
        .agg(F.array_sort(F.collect_list(F.struct("slot", "digest"))).alias("near"))
    )
    near = F.coalesce("near", F.array().cast("array<struct<slot: int, digest: binary>>"))
    return (
        nodes.join(sent, (F.col("tree") == F.col("to_tree")) & (F.col("idx") == F.col("to")), "left")
        .select(*nodes.columns, _joined(near, lambda s: s < slot).alias("before"),
                _joined(near, lambda s: s > slot).alias("after"))
    )


def _climb(nodes: DataFrame, fanout: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """The levels of all trees, lowest first, and for each level the trees whose only node lies there."""
    levels, tops = [], []
    widest = nodes.agg(F.max("size")).first()[0] or 0
    while widest > 1:
        tops.append(nodes.filter("size = 1"))
        levels.append(materialize(_with_siblings(nodes.filter("size > 1"), fanout), "tree-level"))
        nodes = levels[-1].filter(F.col("idx") % fanout == 0).select(
            "tree", F.floor(F.col("idx") / fanout).alias("idx"), F.ceil(F.col("size") / fanout).alias("size"),
            _combined(F.concat("before", "digest", "after")).alias("digest"))
        widest = -(-widest // fanout)
    return levels, [*tops, nodes]


def _descend(levels: list[DataFrame], tops: list[DataFrame], ends: DataFrame, fanout: int) -> DataFrame:
    """All nodes of the lowest level with the path to the root; ``ends`` has the path from each tree's top."""
    found = tops[-1].join(ends, "tree")
    for level, top in zip(reversed(levels), reversed(tops[:-1])):
        above = found.select(F.col("tree").alias("_tree"), F.col("idx").alias("_up"),
                             *[c for c in ends.columns if c != "tree"])
        step = F.array(F.struct("before", "after"))
        found = (
            level.join(above, (F.col("tree") == F.col("_tree")) & (F.floor(F.col("idx") / fanout) == F.col("_up")))
            .withColumn("path", F.concat(step, "path")).drop("_tree", "_up", "before", "after")
            .unionByName(top.join(ends, "tree"))
        )
    return found


def build_manifest(docs: DataFrame, fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
                   id_col: str = "doc_id", tree_col: str = "source", carry: Sequence[str] = (),
                   fanout: int = FANOUT) -> DataFrame:
    """One row per input row: its id, leaf, subroot, root, path, and the columns named in ``carry``.

    ``leaf`` is the digest of ``fields``; leaves of one ``tree_col`` value are
    ordered by id, missing ids first, and trees by that value, a missing one
    first. ``path`` lists the digests before and after the row's own branch on
    each level up to the root, so ``follow_path`` can recompute the root from
    the row alone. Rows that share an id are ordered by their leaf; full
    repeats are leaves of their own. An empty table gives an empty manifest.
    All digests are binary.
    """
    # A prefix keeps a missing value apart from the empty one, and before it.
    tree = F.coalesce(F.concat(F.lit("="), F.col(tree_col).cast("string")), F.lit(""))
    leaves = docs.select(tree.alias("tree"), F.col(id_col).alias("id"),
                         row_digest([F.col(c) for c in fields]).alias("digest"),
                         F.struct(F.lit(0).alias("_"), *carry).alias("carried"))
    leaves = number_rows(materialize(leaves, "leaves"), "place", ["tree", "id", "digest"])
    spans = materialize(leaves.groupBy("tree").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size")), "trees")
    nodes = leaves.join(spans, "tree").select("tree", (F.col("place") - F.col("first")).alias("idx"), "size", "digest",
                                              "id", F.col("digest").alias("leaf"), "carried")
    levels, tops = _climb(nodes, fanout)

    subroots = tops[0].select(_NODE)
    for top in tops[1:]:
        subroots = subroots.unionByName(top.filter("size = 1").select(_NODE))
    subroots = number_rows(subroots.select(F.col("tree").alias("name"), "digest"), "idx", ["name"])
    upper = subroots.select(F.lit("").alias("tree"), "idx", F.lit(spans.count()).cast("long").alias("size"), "digest",
                            "name", F.col("digest").alias("subroot"))
    upper_levels, upper_tops = _climb(upper, fanout)
    root = upper_tops[-1].select("tree", F.col("digest").alias("root"), F.array().cast(_EMPTY_PATH).alias("path"))
    ends = _descend(upper_levels, upper_tops, root, fanout).select(F.col("name").alias("tree"), "subroot", "root", "path")
    ends = materialize(ends, "subroots")
    return _descend(levels, tops, ends, fanout).select(
        F.col("id").alias(id_col), "leaf", "subroot", "root", "path", *[F.col(f"carried.{c}") for c in carry])


def follow_path(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to along a manifest's path; it differs from the manifest's if the row was changed."""
    return F.aggregate(path, leaf, lambda node, step: _combined(F.concat(step["before"], node, step["after"])))


def path_digest(path: Column) -> Column:
    """One digest over all siblings on a path, from the leaf up and from left to right."""
    return _combined(F.aggregate(path, F.lit(b""), lambda out, step: F.concat(out, step["before"], step["after"])))
