import random

import numpy as np

from strata.llm import near_copies
from strata.llm.near_copies import drop_near_copies, near_copy_groups, signatures


def shingle_set(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def brute_force(rows):
    sets = {i: shingle_set(t) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b]:
                shared = len(sets[a] & sets[b])
                if 100 * shared >= 75 * (len(sets[a]) + len(sets[b]) - shared):
                    x, y = root(a), root(b)
                    parent[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), root(i)) for i in sets}


def made_up_texts(rng):
    """Families of texts with random edits, a passage that unrelated texts share, and odd rows."""
    vocabulary = [f"w{i}" for i in range(900)]
    passage = rng.choices(vocabulary, k=60)
    texts = [None, "", "  \n", "one", "One", "one two", "one two three four five", "ONE two three four five"]
    for _ in range(45):
        base = rng.choices(vocabulary, k=rng.choice([6, 12, 40, 120, 400]))
        for _ in range(rng.choice([1, 1, 3, 6])):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 40))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            if rng.random() < 0.3:
                copy += rng.choices(vocabulary, k=len(base) // 5)
            texts.append(" ".join(copy))
    texts += [" ".join(passage + rng.choices(vocabulary, k=rng.choice([10, 25, 60]))) for _ in range(60)]
    rng.shuffle(texts)
    return list(enumerate(texts, 3))


def test_components_equal_brute_force(spark):
    for seed in (1, 2):
        rows = made_up_texts(random.Random(seed))
        table = spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, node long")
        found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copy_groups(table).collect()}
        assert found == brute_force(rows)


def test_groups_split_over_blocks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_ROWS", 5)
    monkeypatch.setattr(near_copies, "TASK_MEMBERS", 50)
    rows = made_up_texts(random.Random(3))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copy_groups(table).collect()}
    assert found == brute_force(rows)


def test_a_large_family_is_joined_in_few_rounds(spark):
    """Variants that are mostly unlike the first of them, so that many pairs are left to try."""
    rng = random.Random(6)
    base, rows = [f"w{i}" for i in range(700)], []
    for i in range(150):
        for at in rng.sample(range(700), 6):
            base[at] = f"x{rng.random()}"
        rows.append((i, " ".join(base)))
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"])
             for r in near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == brute_force(rows)


def test_halved_sketches_equal_short_ones():
    rng = np.random.default_rng(5)
    values, offsets = rng.integers(0, 2 ** 63, 3000, dtype=np.uint64), np.array([0, 1000, 3000])
    long, short = (near_copies.set_sketches(values, offsets, np.array([n, n])).reshape(2, 2, -1) if n > 512 else
                   near_copies.set_sketches(values, offsets, np.array([n, n])).reshape(2, -1) for n in (1024, 512))
    assert (long[:, 0] ^ long[:, 1] == short).all()


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(4)
    for size in [3, 4, 5, 7, 8, 9, 15, 16, 17, 33, 100, 250, 1000] * 8:
        whole = rng.integers(0, 2 ** 63, size * 2, dtype=np.uint64)
        a = whole[:size]
        swaps = rng.integers(0, size // 7 + 1)
        extra = rng.integers(0, (size - swaps) * 4 // 3 - size - swaps + 1) if (size - swaps) * 4 // 3 > size + swaps else 0
        b = np.concatenate([a[swaps:], whole[size:size + swaps + extra]])
        shared = len(np.intersect1d(a, b))
        if 4 * shared < 3 * (len(a) + len(b) - shared) or set(a) == set(b):
            continue
        values, offsets = np.concatenate([np.sort(a), np.sort(b)]), np.array([0, len(a), len(a) + len(b)])
        for common in (np.zeros(0, dtype=np.uint64), np.sort(a[::2]), np.sort(a[size // 10:])):
            sign, owner = signatures(values, offsets, 75, common)
            assert set(sign[owner == 0]) & set(sign[owner == 1])


def test_one_document_of_each_group_stays(spark):
    rows = [(4, "a b c d e f g h i j k l m n"), (2, "a b c d e f g h i j k l m n o"), (7, "x"), (9, None), (None, "q")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r[0] or 0) for r in drop_near_copies(table).collect()) == [0, 2, 7, 9]
    assert near_copy_groups(table.limit(0)).count() == 0
