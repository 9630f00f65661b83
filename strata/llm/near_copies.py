"""Near-duplicate texts by an exact Jaccard join of word shingles (PartEnum).

The domain of shingle hashes is cut into partitions, their number set by a
band of set sizes. Sets with a Jaccard similarity of at least the threshold
differ in a limited number of shingles, so among its first non-empty
partitions, one more than that limit, two similar sets agree on one exactly.
The hash of a partition's shingles, the signature, therefore brings every
similar pair together, and its true similarity is then computed.

Shingles that very many texts share would make large signature groups of
otherwise different texts. They are left out of a text's signatures as long as
the rest still gives enough non-empty partitions; the guarantee holds for any
fixed part of the domain.

Equal sets are one node throughout, so groups of exact copies cost nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.store import materialize
from strata.llm.words import hash_words, mix, shingles, text_slices

#: Signatures compared in one task.
TASK_SIGNATURES = 1_000_000
#: One in how many texts is read to find very common shingles, and how many of those must share one.
#: The share is the same at every size, so a shingle counts as common from the same number of texts on.
SAMPLED_ONE_IN, COMMON_IN, MOST_COMMON = 3, 8, 1_000_000
#: Shingles counted in one task.
COUNTED_SHINGLES = 4_000_000
#: Parts in which a task sorts its shingles or signatures, to need less memory.
SHARES = 8
#: Bits of the filter that tells which texts a comparison needs.
FILTER_BITS = 1 << 24

#: Members compared in one task, the largest side of one comparison, and pairs held in memory at a time.
TASK_MEMBERS, BLOCK_ROWS, COMPARED_AT_ONCE = 20_000, 4096, 100_000
#: Words of long sketches compared at a time.
COMPARED_WORDS = 1 << 20

_SALT = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in ascending order, with n+1 offsets."""
    values, offsets = shingles(*hash_words(texts), width)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    order = np.lexsort((values, owner))
    values = values[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], np.concatenate([[0], np.cumsum(np.bincount(owner[new], minlength=len(texts)))])


def set_nodes(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 64-bit identity of each set; equal sets have equal ones."""
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mix(values ^ _SALT), dtype=np.uint64)])
    return mix(sums[offsets[1:]] - sums[offsets[:-1]] + np.diff(offsets).astype(np.uint64)).view(np.int64)


def set_sketches(values: np.ndarray, offsets: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Parity bits of each set, its number a power of two from 64 up, as consecutive integers.

    Each shingle flips one bit, so the number of bits in which two sketches of
    one length differ is never more than the number of shingles in which the
    sets do. The two halves of a sketch, combined by exclusive or, give the one of half the length.
    """
    owner = np.repeat(np.arange(len(bits)), np.diff(offsets))
    starts = np.cumsum(bits) - bits
    odd = np.bincount(starts[owner] + (values & (bits[owner] - 1).astype(np.uint64)).astype(np.int64),
                      minlength=bits.sum()).astype(np.uint8) & 1
    return np.packbits(odd).view(np.int64)


def _spread(values: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The values at the chosen places, 0 elsewhere."""
    out = np.zeros(len(chosen), dtype=np.int64)
    out[chosen] = values
    return out


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(values))


def _pack(values: np.ndarray) -> np.ndarray:
    """The low six bytes of each 64-bit hash, which tell hashes compared in one place apart and save disk."""
    return values.view(np.uint8).reshape(-1, 8)[:, :6]


def _unpack(raw: pa.Buffer) -> np.ndarray:
    out = np.zeros((raw.size // 6, 8), dtype=np.uint8)
    out[:, :6] = np.frombuffer(raw, dtype=np.uint8).reshape(-1, 6)
    return out.reshape(-1).view(np.uint64)


def _project(values, offsets, parts, limits, salts):
    """Signatures of the first non-empty partitions of each set, their owners, and who has enough.

    ``parts`` is the number of partitions for each set, 0 for one per shingle.
    """
    owner = np.repeat(np.arange(len(parts)), np.diff(offsets))
    slot = np.where(parts[owner] > 0, ((values >> np.uint64(32)) * parts[owner]) >> np.uint64(32), values)
    new = np.ones(len(values), dtype=bool)
    new[1:] = (slot[1:] != slot[:-1]) | (owner[1:] != owner[:-1])
    firsts = np.flatnonzero(new)
    filled = np.bincount(owner[firsts], minlength=len(parts))
    if not len(firsts):
        return np.zeros(0, dtype=np.uint64), firsts, filled > limits
    sums = np.add.reduceat(mix(values), firsts)
    owner = owner[firsts]
    rank = np.arange(len(firsts)) - np.repeat(np.cumsum(filled) - filled, filled)
    keep = rank <= limits[owner]
    signature = mix(sums + mix(slot[firsts] + _SALT) + salts[owner])
    return signature[keep], owner[keep], filled > limits


def _subset(values, offsets, chosen):
    sizes = np.diff(offsets)
    return values[np.repeat(chosen, sizes)], np.concatenate([[0], np.cumsum(sizes[chosen])])


def signatures(values: np.ndarray, offsets: np.ndarray, percent: int,
               common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signatures and owners such that any two different, similar sets share one.

    A set of size s has partners of size percent/100 * s and more, up to the
    inverse, and differs from each in at most s * (100 - percent) / percent
    shingles. Bands double in size; a set also joins the band below when a
    partner can lie there. A set without enough non-empty partitions among its
    uncommon shingles adds signatures over all shingles, and if those are too
    few as well, one per shingle.
    """
    sizes = np.diff(offsets)
    limits = sizes * (100 - percent) // percent
    band = np.floor(np.log2(np.maximum(sizes, 1))).astype(np.int64)
    found, owners = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
    for below in (0, 1):
        chosen = limits > 0  # sets that allow no difference are equal to their partners
        if below:
            chosen &= (sizes * percent < 100 * 2 ** band) & (band > 0)
        left = np.flatnonzero(chosen)
        for scheme in range(3):
            mask = np.zeros(len(sizes), dtype=bool)
            mask[left] = True
            own, bounds = _subset(values, offsets, mask)
            if scheme == 0:
                if not len(common):
                    continue
                keep = common[np.minimum(np.searchsorted(common, own), len(common) - 1)] != own
                kept = np.concatenate([[0], np.cumsum(keep)])
                own, bounds = own[keep], kept[bounds]
            top = band[left] - below
            parts = np.ceil(1.8 * (100 - percent) / percent * 2.0 ** (top + 1)).astype(np.uint64)
            salts = (top * 4 + scheme).astype(np.uint64) * _SALT
            if scheme == 2:
                parts = np.zeros_like(parts)
            signature, owner, enough = _project(own, bounds, parts, limits[left], salts)
            found.append(signature)
            owners.append(left[owner])
            left = left[~enough]
            if not len(left):
                break
    return np.concatenate(found), np.concatenate(owners)


def common_shingles(texts: DataFrame, shingle_total: int, width: int) -> np.ndarray:
    """Shingles that several of a fixed share of all texts have; they only steer the choice of signatures."""
    tasks = max(8, -(-shingle_total // (SAMPLED_ONE_IN * COUNTED_SHINGLES)))

    def count(batches):
        parts = [np.zeros(0, dtype=np.uint64)]
        for batch in batches:
            parts += [shingle_sets(batch.column(0).slice(a, b - a), width)[0] for a, b in text_slices(batch.column(0))]
        # Share by share, so that only a part of the task's shingles is sorted at a time.
        for share in range(SHARES):
            values, n = np.unique(np.concatenate([p[p % np.uint64(SHARES) == share] for p in parts]), return_counts=True)
            # Most shingles occur once in a task; a common one occurs more often in some task.
            keep = n > 1
            yield pa.RecordBatch.from_arrays([pa.array(values[keep].view(np.int64)), pa.array(n[keep])], ["value", "n"])

    sample = texts.filter(F.pmod(F.xxhash64("id"), F.lit(SAMPLED_ONE_IN)) == 0).select("text").coalesce(tasks)
    found = (sample.mapInArrow(count, "value long, n long").groupBy("value").agg(F.sum("n").alias("n"))
             .filter(F.col("n") >= COMMON_IN).orderBy(F.col("n").desc(), "value").limit(MOST_COMMON).select("value"))
    return np.sort(found.toPandas()["value"].to_numpy(dtype=np.int64).view(np.uint64))


def _groups(texts: DataFrame, shingle_total: int, percent: int, width: int, common: np.ndarray) -> DataFrame:
    """Nodes that share a signature: group, node. Groups with equal members appear once per task.

    Signatures travel packed, one row per slice of texts and target task.
    """
    tasks = max(1, -(-shingle_total // (2 * TASK_SIGNATURES)))

    def pack(sign: np.ndarray, node: np.ndarray) -> pa.RecordBatch:
        target = (sign % np.uint64(tasks)).astype(np.int32)
        order = np.lexsort((node, target))
        # The task stands for the remainder, so more tasks leave more of each signature.
        target, sign, node = target[order], _pack(sign[order] // np.uint64(tasks)), node[order]
        found, bounds = np.unique(target, return_index=True)
        rows = []
        for t, begin, end in zip(found.tolist(), bounds, np.append(bounds[1:], len(target))):
            own = node[begin:end]
            heads = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
            counts = np.diff(np.append(heads, len(own))).astype(np.int32)
            rows.append((t, own[heads].tobytes(), counts.tobytes(), sign[begin:end].tobytes()))
        columns = list(zip(*rows)) if rows else [[]] * 4
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])],
            ["task", "nodes", "counts", "signs"])

    def emit(batches):
        seen: set[int] = set()
        for batch in batches:
            for a, b in text_slices(batch.column(0)):
                values, offsets = shingle_sets(batch.column(0).slice(a, b - a), width)
                node = set_nodes(values, offsets)
                fresh = np.zeros(len(node), dtype=bool)
                for i, n in enumerate(node.tolist()):
                    if n not in seen:
                        seen.add(n)
                        fresh[i] = True
                sign, owner = signatures(*_subset(values, offsets, fresh), percent, common)
                yield pack(sign, node[fresh][owner])

    def shared_by(sign: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each signature of several nodes: an identity of its set of nodes, their number, and the nodes."""
        order = np.lexsort((node, sign))
        sign, node = sign[order], node[order]
        new = np.ones(len(sign), dtype=bool)
        new[1:] = (sign[1:] != sign[:-1]) | (node[1:] != node[:-1])
        sign, node = sign[new], node[new]
        heads = np.flatnonzero(np.concatenate([np.ones(min(len(sign), 1), dtype=bool), sign[1:] != sign[:-1]]))
        sizes = np.diff(np.append(heads, len(sign)))
        several = sizes > 1
        node, sizes = node[np.repeat(several, sizes)], sizes[several]
        heads = np.cumsum(sizes) - sizes
        sums = np.add.reduceat(mix(node.view(np.uint64)), heads) if len(heads) else np.zeros(0, dtype=np.uint64)
        return mix(sums + sizes.astype(np.uint64)).view(np.int64), sizes, node

    def match(table: pa.Table) -> pa.Table:
        def joined(name, kind):
            return np.concatenate([np.frombuffer(x.as_buffer(), dtype=kind) for x in table[name]])

        node = np.repeat(joined("nodes", np.int64), joined("counts", np.int32))
        sign = np.concatenate([_unpack(x.as_buffer()) for x in table["signs"]])
        members, sizes, nodes = [], [], []
        for share in range(SHARES):
            chosen = sign % np.uint64(SHARES) == share
            found = shared_by(sign[chosen], node[chosen])
            for column, values in zip((members, sizes, nodes), found):
                column.append(values)
        del sign, node
        members, sizes, nodes = np.concatenate(members), np.concatenate(sizes), np.concatenate(nodes)
        _, first = np.unique(members, return_index=True)
        chosen = np.zeros(len(members), dtype=bool)
        chosen[first] = True
        return pa.table([pa.array(np.repeat(members[chosen], sizes[chosen])), pa.array(nodes[np.repeat(chosen, sizes)])],
                        ["group", "node"])

    packed = texts.select("text").mapInArrow(emit, "task int, nodes binary, counts binary, signs binary")
    return packed.groupBy("task").applyInArrow(match, "group long, node long")


def _similar(pairs: DataFrame, texts: DataFrame, chosen: DataFrame, percent: int, width: int) -> DataFrame:
    """The pairs (a, b) of nodes whose sets are similar.

    ``chosen`` names one text per node. Sets are computed only for texts that
    pass a bit filter of fixed size over the ids that the pairs need.
    """
    needed = materialize(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(chosen, "node"), "needed")
    bit = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    # At most FILTER_BITS / 64 rows.
    words = (needed.select(bit.alias("bit")).groupBy(F.floor(F.col("bit") / 64).cast("int").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits")).toPandas())
    wanted = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    wanted[words["word"].to_numpy(dtype=np.int64)] = words["bits"].to_numpy(dtype=np.int64)
    wanted = np.unpackbits(wanted.view(np.uint8), bitorder="little").astype(bool)

    def load(batches):
        for batch in batches:
            batch = batch.filter(pa.array(wanted[batch.column(1).to_numpy()]))
            for a, b in text_slices(batch.column(0)):
                values, offsets = shingle_sets(batch.column(0).slice(a, b - a), width)
                raw = _pack(values).tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(set_nodes(values, offsets)),
                     pa.array([raw[6 * i:6 * j] for i, j in zip(offsets[:-1], offsets[1:])], pa.binary())],
                    ["node", "members"])

    sets = texts.select("text", bit.alias("bit")).mapInArrow(load, "node long, members binary")

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(left, right):
            a, b = _unpack(a.as_buffer()), _unpack(b.as_buffer())
            both = len(a) + len(b)
            shared = both - len(np.unique(np.concatenate([a, b])))
            out.append(100 * shared >= percent * (both - shared))
        return pa.array(out, pa.bool_())

    return (pairs.join(sets.select(F.col("node").alias("a"), F.col("members").alias("set_a")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("members").alias("set_b")), "b")
            .filter(similar("set_a", "set_b")).select("a", "b"))


def _possible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs that set sizes and sketches do not rule out."""
    known = sets.dropDuplicates(["node"])
    for end in ("a", "b"):
        pairs = pairs.join(known.select(F.col("node").alias(end), F.col("n_shingles").alias(f"n_{end}"),
                                        F.col("sketch").alias(f"sketch_{end}"), F.col("fine").alias(f"fine_{end}")), end)
    small, large = F.least("n_a", "n_b"), F.greatest("n_a", "n_b")
    pairs = pairs.filter(100 * small >= percent * large)
    differing = F.lit(0)
    for i in range(8):
        differing += F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i]))

    def halved(end: str, other: str) -> Column:
        # Sets of similar sizes have fine sketches of one length, or one is twice as long.
        fine, half = F.col(f"fine_{end}"), F.size(f"fine_{other}")
        return F.when(F.size(fine) > half, F.zip_with(F.slice(fine, 1, half), F.slice(fine, half + 1, half),
                                                      lambda x, y: x.bitwiseXOR(y))).otherwise(fine)

    finely = F.aggregate(F.zip_with(halved("a", "b"), halved("b", "a"), lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                         F.lit(0), lambda total, n: total + n)
    most = (100 - percent) * (small + large)
    return (pairs.filter((100 + percent) * differing <= most)
            .filter((F.size("fine_a") == 0) | (F.size("fine_b") == 0) | ((100 + percent) * finely <= most))
            .select("a", "b"))


def _circles(placed: DataFrame, unfinished: DataFrame | None) -> DataFrame:
    """Members to compare with each other, by the node that leads their signature groups.

    Groups with one smallest node, the lead, form one circle. The variants of a
    text share many groups but few leads, so each of them is sent and compared
    once instead of once per group. Members outside the component of the lead,
    the strays, are compared with all members. With ``unfinished``, only those
    nodes count as strays.
    """
    lead = (placed.groupBy("group")
            .agg(F.min(F.struct("node", "component")).alias("lead"), F.min("component").alias("low"),
                 F.max("component").alias("high"))
            .filter("low <> high").select("group", "lead"))
    members = (placed.join(lead, "group")
               .select(F.col("lead.node").alias("circle"), "node", "component",
                       (F.col("component") != F.col("lead.component")).alias("stray")).distinct())
    if unfinished is None:
        return members.withColumn("after", F.lit(None).cast("struct<far: double, a: long>"))
    return members.join(unfinished, "node", "left").withColumn("stray", F.col("stray") & F.col("after").isNotNull())


def _dealt(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Members of circles in the cells where they are compared.

    Both sides of a circle, strays and all members, are dealt into blocks and
    every pair of blocks is compared in one cell, so a large circle is spread
    over many tasks.
    """
    blocks = members.groupBy("circle").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("columns"),
                                           F.ceil(F.count_if("stray") / BLOCK_ROWS).cast("int").alias("lines")).filter("lines > 0")
    block = F.xxhash64("node")
    sides = F.concat(
        F.transform(F.sequence(F.lit(0), F.col("lines") - 1),
                    lambda line: F.struct(line.alias("line"), F.pmod(block, "columns").cast("int").alias("column"),
                                          F.lit(False).alias("stray"))),
        F.transform(F.sequence(F.lit(0), F.when(F.col("stray"), F.col("columns") - 1).otherwise(0)),
                    lambda column: F.struct(F.pmod(block, "lines").cast("int").alias("line"), column.alias("column"),
                                            F.lit(True).alias("stray"))))
    return (members.join(blocks, "circle")
            .join(sets.dropDuplicates(["node"]).select("node", "n_shingles", "sketch", "fine"), "node")
            .select("circle", "node", "component", "n_shingles", "sketch", "fine", F.col("after.far").alias("after_far"),
                    F.col("after.a").alias("after_a"), F.col("stray").alias("is_stray"), F.explode(sides).alias("side"))
            .filter("is_stray OR NOT side.stray")
            .select(F.xxhash64("circle", "side.line", "side.column").alias("cell"), "side.stray", "node", "component",
                    "n_shingles", "sketch", "fine", "after_far", "after_a"))


class _Sketches:
    """The long sketches of a task's members, compared in pairs."""

    def __init__(self, fine: pa.ListArray):
        offsets = fine.offsets.to_numpy()
        self.words = pa.compute.list_flatten(fine).to_numpy().view(np.uint64)
        self.starts, self.lengths = offsets[:-1] - offsets[0], np.diff(offsets)

    def _folded(self, rows: np.ndarray, length: int) -> np.ndarray:
        """Sketches of ``length`` words; the two halves of one twice as long are combined."""
        at = self.starts[rows][:, None] + np.arange(length)
        out = self.words[at]
        double = self.lengths[rows] > length
        out[double] ^= self.words[at[double] + length]
        return out

    def differing(self, x: np.ndarray, y: np.ndarray, otherwise: np.ndarray) -> np.ndarray:
        """Bits in which the sketches of each pair differ, or the given number where either set has none."""
        out = otherwise.copy()
        shorter = np.minimum(self.lengths[x], self.lengths[y])
        for length in np.unique(shorter[shorter > 0]).tolist():
            rows = np.flatnonzero(shorter == length)
            for part in np.array_split(rows, -(-len(rows) * length // COMPARED_WORDS)):
                both = self._folded(x[part], length) ^ self._folded(y[part], length)
                out[part] = np.bitwise_count(both).sum(axis=1, dtype=np.int64)
        return out


def _nearest_apart(dealt: DataFrame, members: int, most: int, percent: int) -> DataFrame:
    """For each stray, its ``most`` nearest members of other components that may be similar to it.

    Columns: the stray b, the member a, how far apart their sketches are, and
    whether b has more such members. Pairs come in order of (far, a), and only
    those after the stray's last one.
    """
    tasks = max(1, -(-members // TASK_MEMBERS))

    def nearest(far, a, b, more):
        """The first ``most`` different members of each stray, and whether any were left."""
        order = np.lexsort((a, far, b))
        far, a, b, more = far[order], a[order], b[order], more[order]
        new = np.ones(len(b), dtype=bool)
        new[1:] = (b[1:] != b[:-1]) | (a[1:] != a[:-1])
        far, a, b, more = far[new], a[new], b[new], more[new]
        heads = np.flatnonzero(np.concatenate([np.ones(min(len(b), 1), dtype=bool), b[1:] != b[:-1]]))
        sizes = np.diff(np.append(heads, len(b)))
        if len(heads):
            more = np.repeat(np.logical_or.reduceat(more, heads) | (sizes > most), sizes)
        keep = np.arange(len(b)) - np.repeat(heads, sizes) < most
        return far[keep], a[keep], b[keep], more[keep]

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("cell")
        stray = table["stray"].to_numpy()
        cell, node, component, size = (table[c].to_numpy() for c in ("cell", "node", "component", "n_shingles"))
        after_far = pa.compute.fill_null(table["after_far"], -1.0).to_numpy()
        after_a = pa.compute.fill_null(table["after_a"], 0).to_numpy()
        sketch = pa.compute.list_flatten(table["sketch"]).to_numpy().view(np.uint64).reshape(-1, 8)
        fine = _Sketches(table["fine"].combine_chunks())
        lines, columns = np.flatnonzero(stray), np.flatnonzero(~stray)
        begin = np.searchsorted(cell[columns], cell[lines])
        count = np.searchsorted(cell[columns], cell[lines], side="right") - begin
        ends = np.cumsum(count)
        found, i = [(np.zeros(0), *np.zeros((2, 0), dtype=np.int64), np.zeros(0, dtype=bool))], 0
        while i < len(lines):
            j = max(i + 1, int(np.searchsorted(ends, ends[i] - count[i] + COMPARED_AT_ONCE)))
            n = count[i:j]
            x = np.repeat(lines[i:j], n)
            y = columns[np.arange(n.sum()) + np.repeat(begin[i:j] - np.cumsum(n) + n, n)]
            possible = ((component[x] != component[y])
                        & (100 * np.minimum(size[x], size[y]) >= percent * np.maximum(size[x], size[y])))
            x, y = x[possible], y[possible]
            differing = np.bitwise_count(sketch[x] ^ sketch[y]).sum(axis=1, dtype=np.int64)
            possible = (100 + percent) * differing <= (100 - percent) * (size[x] + size[y])
            x, y = x[possible], y[possible]
            differing = fine.differing(x, y, differing[possible])
            far, a = differing / (size[x] + size[y]), node[y]
            possible = (((100 + percent) * differing <= (100 - percent) * (size[x] + size[y]))
                        & ((far > after_far[x]) | ((far == after_far[x]) & (a > after_a[x]))))
            found.append(nearest(far[possible], a[possible], node[x[possible]], np.zeros(possible.sum(), dtype=bool)))
            i = j
        far, a, b, more = nearest(*(np.concatenate(c) for c in zip(*found)))
        return pa.table([pa.array(b), pa.array(a), pa.array(far), pa.array(more)], ["b", "a", "far", "more"])

    found = materialize(dealt.withColumn("task", F.pmod("cell", F.lit(tasks))).groupBy("task").applyInArrow(
        compare, "b long, a long, far double, more boolean"), "nearest")
    # At most ``most`` rows of a stray come from each task.
    found = found.groupBy("b", "a").agg(F.min("far").alias("far"), F.max("more").alias("more"))
    own = Window.partitionBy("b")
    return (found.withColumn("place", F.row_number().over(own.orderBy("far", "a")))
            .withColumn("more", F.max("more").over(own) | (F.count(F.lit(1)).over(own) > most))
            .filter(F.col("place") <= most).drop("place"))


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))


def near_copy_groups(docs: DataFrame, percent: int = 75, width: int = 5, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row per input row: id, n_shingles and component_id.

    Two texts are linked when their sets of ``width``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100; component_id is the
    smallest id reachable over links. Words are lower-cased in ASCII and split
    at ASCII white space; a text with fewer words has its whole sequence as
    its one shingle, and one without words is linked with nothing. Rows without
    an id are in no component (null). Ids are integers.

    Repeated rows each get their own output row with the same component. An
    empty table gives no rows. Other columns of ``docs`` are ignored, whatever
    their names.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def describe(batches):
        for batch in batches:
            for a, b in text_slices(batch.column(1)):
                values, offsets = shingle_sets(batch.column(1).slice(a, b - a), width)
                sizes = np.diff(offsets)
                short = np.full(b - a, 512)
                large = sizes > 512
                fine = 2 ** np.ceil(np.log2(np.maximum(sizes[large], 1))).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(sizes), pa.array(set_nodes(values, offsets)),
                     _lists(set_sketches(values, offsets, short), short // 64),
                     _lists(set_sketches(*_subset(values, offsets, large), fine), _spread(fine // 64, large))],
                    ["id", "n_shingles", "node", "sketch", "fine"])

    rows = materialize(texts.mapInArrow(
        describe, "id long, n_shingles long, node long, sketch array<long>, fine array<long>"), "text-sets")
    filled = rows.filter("n_shingles > 0 AND id IS NOT NULL")
    totals = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_shingles"), F.lit(0))).first()
    held = texts.filter("id IS NOT NULL")
    common = common_shingles(held, totals[1], width)
    groups = materialize(_groups(held, totals[1], percent, width, common), "signature-groups")
    chosen = filled.groupBy("node").agg(F.min("id").alias("id"))

    # First every node is compared with one other: the smallest that leads any of its groups.
    leaders = groups.groupBy("group").agg(F.min("node").alias("a"))
    first = (groups.join(leaders, "group").groupBy(F.col("node").alias("b")).agg(F.min("a").alias("a"))
             .filter("a <> b").select("a", "b"))
    near = materialize(_possible(first, filled, percent), "pairs")
    components = connected_components(materialize(_similar(near, held, chosen, percent, width), "links"))
    # Then members that a group's leader did not reach are compared with the nearest ones of other components.
    # Most join at once; those with more members to try come back, with a longer list each time.
    unfinished, most = None, 1
    while unfinished is None or not unfinished.isEmpty():
        if unfinished is not None:
            open_groups = groups.join(unfinished, "node", "left_semi").select("group").distinct()
            groups = materialize(groups.join(open_groups, "group", "left_semi"), "signature-groups")
        placed = materialize(_with_component(groups, components), "placed")
        members = materialize(_circles(placed, unfinished), "circles")
        tried = materialize(_nearest_apart(_dealt(members, filled), members.count(), most, percent), "pairs")
        pairs = tried.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        links = materialize(_similar(pairs, held, chosen, percent, width), "links")
        # What was joined before stays so; new links can only join whole components.
        components = connected_components(links.union(components.select("node", "component")))
        unfinished = materialize(tried.filter("more").groupBy(F.col("b").alias("node"))
                                 .agg(F.max(F.struct("far", "a")).alias("after")), "unfinished")
        most *= 16

    placed = _with_component(filled.select("id", "node"), components)
    smallest = placed.groupBy("component").agg(F.min("id").alias("component_id"))
    by_node = (placed.select("node", "component").distinct().join(smallest, "component")
               .select("node", "component_id"))
    return (rows.join(by_node, "node", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.when(F.col("id").isNotNull(), F.col("component_id")))
                    .otherwise(F.col("id")).alias("component_id")))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id. Rows without an id all stay."""
    groups = near_copy_groups(docs, id_col=id_col, **options)
    kept = groups.filter(F.col(id_col) == F.col("component_id")).select(id_col).distinct()
    return docs.join(kept, id_col, "left_semi").select(docs.columns).unionByName(docs.filter(F.col(id_col).isNull()))
