from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from strata.llm.merkle import build_manifest, follow_path, hex_text, path_digest, row_digest

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf_of(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes, fanout):
    """Root of a list of digests, and the sibling digests of each on every level."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + fanout, len(nodes))) for i in range(0, len(nodes), fanout)]
        for run in runs:
            for i in run:
                for leaf in members[i]:
                    paths[leaf].append("".join(nodes[j] for j in run if j != i))
        members = [[leaf for i in run for leaf in members[i]] for run in runs]
        nodes = [digest("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], paths


def expected(rows, fanout):
    trees = {}
    for row in rows:
        trees.setdefault(row[1], []).append(row)
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    built = []
    for name in names:
        own = sorted(((r[0] is not None, r[0] or 0, leaf_of(r)), r) for r in trees[name])
        leaves = [key[2] for key, _ in own]
        built.append(([r for _, r in own], leaves, *climb(leaves, fanout)))
    root, upper = climb([b[2] for b in built], fanout)
    return sorted((str(row[0]), leaf, subroot, root, digest("".join(path + above)))
                  for (own, leaves, subroot, paths), above in zip(built, upper)
                  for row, leaf, path in zip(own, leaves, paths))


def sample_rows():
    """Made-up documents: one large source, small ones, a missing and an empty one, repeats and missing ids."""
    rows = [(i * 7 % 1000, "big", "en", i, f"text {i} é") for i in range(300)]
    rows += [(2000 + i, f"s{i % 3}", None, None, "" if i % 2 else None) for i in range(20)]
    rows += [(3000, None, "en", 1, "x"), (3001, "", "en", 1, "x"), (3002, "lone", "en", 1, "ABC")]
    return rows + [(5000, "s1", "en", 2, "same")] * 2 + [(None, "s2", "en", 2, "no id"), (None, "s2", "en", 3, "nor this")]


@pytest.mark.parametrize("fanout", [2, 5, 16])
def test_equals_a_tree_built_in_memory(spark, fanout):
    docs = spark.createDataFrame([(*r, "clash") for r in sample_rows()], SCHEMA)
    manifest = build_manifest(docs, fanout=fanout)
    found = manifest.select(F.col("doc_id").cast("string"), hex_text(F.col("leaf")), hex_text(F.col("subroot")),
                            hex_text(F.col("root")), hex_text(path_digest(F.col("path"))),
                            (follow_path(F.col("leaf"), F.col("path")) == F.col("root"))).collect()
    assert all(r[5] for r in found)
    assert sorted((str(r[0]), *r[1:5]) for r in found) == expected(sample_rows(), fanout)


def test_a_changed_row_leads_to_another_root(spark):
    docs = spark.createDataFrame([(*r, None) for r in sample_rows()], SCHEMA)
    changed = row_digest([F.lower("text") if c == "text" else F.col(c) for c in FIELDS])
    manifest = build_manifest(docs.withColumn("now", changed), carry=["now"])
    wrong = manifest.filter(follow_path(F.col("now"), F.col("path")) != F.col("root"))
    assert [r[0] for r in wrong.select("doc_id").collect()] == [3002]


def test_one_row_and_none(spark):
    one = spark.createDataFrame([(1, None, None, None, None, None)], SCHEMA)
    row = build_manifest(one).first()
    assert row["leaf"] == row["subroot"] == row["root"] and row["path"] == []
    assert build_manifest(one.limit(0)).count() == 0
