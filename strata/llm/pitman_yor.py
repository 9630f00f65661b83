"""A hierarchical Pitman-Yor language model over a corpus of any size.

Every context, a hash bucket of the previous word, is a Chinese restaurant
whose customers are the words that follow it. Each table sends one customer to
the restaurant all contexts share, so that rare contexts lean on overall word
use. Seating is resampled by Gibbs sweeps and the tables are averaged over the
kept sweeps, which averages the predictive probabilities.

Counts and texts travel to the task that owns a word, packed into one row per
batch and task. The commonest words are spread over all tasks by their
context, so no word makes a large task. Contexts and common words have tables
of fixed size; everything else about the model stays distributed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.store import materialize
from strata.llm.words import hash_words, mix, text_slices

CONTEXT_BITS, WORD_BITS, COMMON_WORDS = 18, 38, 4096
CONTEXTS = 1 << CONTEXT_BITS
#: Words handled in one task.
TASK_WORDS = 2_000_000
#: Text sent at once from one task.
PIECE_BYTES = 12 << 20
#: Texts read to choose the common words; the choice affects speed only.
SAMPLED_TEXTS = 2000
#: Customers seated one by one before larger groups are seated in blocks.
SINGLE_SEATS = 64
SWEEPS, KEPT_SWEEPS = 5, 3

_END, _START = np.uint64(0x5D588B656C078965), np.uint64(0x27D4EB2F165667C5)
_WORD_MASK, _CONTEXT_MASK = np.uint64((1 << WORD_BITS) - 1), np.uint64(CONTEXTS - 1)


def _pack(keys: np.ndarray) -> bytes:
    """Keys of 56 bits as 7 bytes each."""
    return np.ascontiguousarray(keys).view(np.uint8).reshape(-1, 8)[:, :7].tobytes()


def _unpack(parts) -> np.ndarray:
    raw = np.concatenate([np.zeros(0, dtype=np.uint8), *(np.frombuffer(p.as_buffer(), dtype=np.uint8) for p in parts)])
    out = np.zeros((len(raw) // 7, 8), dtype=np.uint8)
    out[:, :7] = raw.reshape(-1, 7)
    return out.reshape(-1).view(np.uint64)


def _pieces(batches, column: int):
    """The record batches cut to about PIECE_BYTES of text each, which bounds a worker's memory."""
    for batch in batches:
        for a, b in text_slices(batch.column(column), PIECE_BYTES):
            yield batch.slice(a, b - a)


def _join(parts, kind) -> np.ndarray:
    return np.concatenate([np.zeros(0, dtype=kind), *(np.frombuffer(p.as_buffer(), dtype=kind) for p in parts)])


def text_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, their (word, context) keys, and the n+1 offsets."""
    words, offsets = hash_words(texts)
    counts = np.diff(offsets) + 1
    bounds = np.concatenate([[0], np.cumsum(counts)])
    tokens = np.full(bounds[-1], _END, dtype=np.uint64)
    inside = np.ones(len(tokens), dtype=bool)
    inside[bounds[1:] - 1] = False
    tokens[inside] = words
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[bounds[:-1]] = _START
    context = mix(before + _START) >> np.uint64(64 - CONTEXT_BITS)
    return tokens, (tokens & _WORD_MASK) << np.uint64(CONTEXT_BITS) | context, bounds


def _find(values: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Position of each value in the sorted members, -1 where absent."""
    if not len(members):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(members, values), len(members) - 1)
    return np.where(members[at] == values, at, -1)


def _targets(tokens: np.ndarray, keys: np.ndarray, common: np.ndarray, tasks: int) -> np.ndarray:
    spread = _find(tokens & _WORD_MASK, common) >= 0
    return np.where(spread, mix(keys) % np.uint64(tasks), (tokens >> np.uint64(WORD_BITS)) % np.uint64(tasks)).astype(np.int32)


def seat(counts: np.ndarray, base: np.ndarray, discount: float, rng) -> np.ndarray:
    """Tables drawn for groups of equal customers; counts must be in descending order.

    Customer i opens a new table with odds ``base`` to i - discount * tables.
    Beyond SINGLE_SEATS customers, blocks of an eighth of those seated share
    one probability.
    """
    tables = np.ones(len(counts), dtype=np.int64)
    seated, most = 1, int(counts[0]) if len(counts) else 0
    while seated < most:
        m = int(np.searchsorted(-counts, -seated, side="left"))
        t, b = tables[:m], base[:m]
        new = b / (b + seated - discount * t)
        if seated < SINGLE_SEATS:
            t += rng.random(m) < new
            seated += 1
        else:
            block = seated // 8
            t += rng.binomial(np.minimum(block, counts[:m] - seated), np.clip(new, 0, 1))
            seated += block
    return tables


class PitmanYorModel:
    """Fitted seating, distributed by word; ``score`` gives log probabilities of texts."""

    def __init__(self, parts: DataFrame, common: np.ndarray, tasks: int, totals: np.ndarray, distinct: int,
                 discount: float, strength: float):
        self.parts, self.common, self.tasks = parts, common, tasks
        self.discount, self.strength, self.distinct = discount, strength, distinct
        self.totals = totals  # customers and tables: first per context, then per common word
        self.tokens = int(totals[0, :CONTEXTS].sum())

    @classmethod
    def fit(cls, texts: DataFrame, text_col: str = "text", discount: float = 0.7, strength: float = 1.0,
            seed: int = 11) -> PitmanYorModel:
        """Learn from every row of ``texts``; null texts count as empty, and every text has an end token."""
        texts = texts.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        size = texts.agg(F.count(F.lit(1)), F.sum(F.octet_length("text"))).first()
        tasks = max(1, -(-(size[1] or 0) // (6 * TASK_WORDS)))
        sampled = [r["text"] for r in texts.filter(F.octet_length("text") < 100_000)
                   .filter(F.pmod(F.xxhash64("text"), F.lit(max(1, size[0] // SAMPLED_TEXTS))) == 0)
                   .limit(SAMPLED_TEXTS).toLocalIterator()]
        words, n = np.unique(text_keys(pa.array(sampled, pa.string()))[0] & _WORD_MASK, return_counts=True)
        common = np.sort(words[np.argsort(-n, kind="stable")[:COMMON_WORDS]])

        def count(batches):
            for texts in _pieces(batches, 0):
                tokens, keys, _ = text_keys(texts.column(0))
                keys, first, n = np.unique(keys, return_index=True, return_counts=True)
                target = _targets(tokens[first], keys, common, tasks)
                order = np.argsort(target, kind="stable")
                bounds = np.searchsorted(target[order], np.arange(tasks + 1))
                chosen = [order[bounds[t]:bounds[t + 1]] for t in range(tasks)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(tasks, dtype=np.int32)), pa.array([_pack(keys[c]) for c in chosen], pa.binary()),
                     pa.array([n[c].astype(np.uint32).tobytes() for c in chosen], pa.binary())], ["task", "keys", "counts"])

        def learn(table: pa.Table) -> pa.Table:
            task = table["task"][0].as_py()
            rng = np.random.default_rng([seed, task])
            keys, where = np.unique(_unpack(table["keys"]), return_inverse=True)
            counts = np.bincount(where, _join(table["counts"], np.uint32), len(keys)).astype(np.int64)
            context = (keys & _CONTEXT_MASK).astype(np.int64)
            words, word = np.unique(keys >> np.uint64(CONTEXT_BITS), return_inverse=True)
            place = _find(words, common)
            share = np.where(place >= 0, tasks, 1)  # common words have as many tables again in every other task
            several = np.flatnonzero(counts > 1)
            several = several[np.argsort(-counts[several], kind="stable")]
            tables, kept = np.ones(len(keys), dtype=np.int64), np.zeros(len(keys))
            for sweep in range(SWEEPS):
                served = np.bincount(word, tables, len(words)) * share
                overall = (served - discount) / (strength + tables.sum() * tasks)
                in_context = np.bincount(context, tables, CONTEXTS) * tasks
                base = (strength + discount * in_context[context[several]]) * overall[word[several]]
                tables[several] = seat(counts[several], base, discount, rng)
                if sweep >= SWEEPS - KEPT_SWEEPS:
                    kept += tables / KEPT_SWEEPS
            shared = place >= 0
            sums = np.zeros((2, CONTEXTS + COMMON_WORDS), dtype=np.float64)
            for row, values in enumerate((counts, kept)):
                sums[row, :CONTEXTS] = np.bincount(context, values, CONTEXTS)
                sums[row, CONTEXTS + place[shared]] = np.bincount(word, values, len(words))[shared]
            own = [words[~shared].tobytes(), *(np.bincount(word, v, len(words))[~shared].tobytes() for v in (counts, kept))]
            return pa.table([pa.array([task], pa.int32()), pa.array([int((~shared).sum())]),
                             *(pa.array([v], pa.binary()) for v in (
                                 _pack(keys), (counts - discount * kept).astype(np.float32).tobytes(), *own, sums.tobytes()))],
                            ["task", "distinct", "keys", "left", "words", "word_counts", "word_tables", "sums"])

        parts = materialize(
            texts.mapInArrow(count, "task int, keys binary, counts binary").groupBy("task").applyInArrow(
                learn, "task int, distinct long, keys binary, left binary, words binary, word_counts binary, "
                       "word_tables binary, sums binary"), "seating")
        totals = _add_up(parts.select("sums"), (2, CONTEXTS + COMMON_WORDS))
        distinct = (parts.agg(F.sum("distinct")).first()[0] or 0) + int((totals[0, CONTEXTS:] > 0).sum())
        return cls(parts.drop("distinct", "sums"), common, tasks, totals, distinct, discount, strength)

    def score(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """One row per input row: id, n_tokens, n_known, base_score and score.

        Scores are log10 probabilities of the whole text and its end. A word
        that was never seen counts as one outcome, "unknown". base_score is
        that of single words with 0.5 added to every count.
        """
        common, tasks, totals, discount, strength = self.common, self.tasks, self.totals, self.discount, self.strength
        tokens, distinct = self.tokens, self.distinct
        served = strength + totals[1, :CONTEXTS].sum()

        def send(batches):
            for number, batch in enumerate(_pieces(batches, 1)):
                words, keys, bounds = text_keys(batch.column(1))
                sizes = np.diff(bounds)
                owner = np.repeat(np.arange(len(sizes)), sizes)
                target = _targets(words, keys, common, tasks)
                order = np.argsort(target, kind="stable")
                bounds = np.searchsorted(target[order], np.arange(tasks + 1))
                chosen = [order[bounds[t]:bounds[t + 1]] for t in range(tasks)]
                name = (TaskContext.get().partitionId() << 32) + number
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(tasks, dtype=np.int32)), pa.array([name] * tasks, pa.int64()),
                     pa.array([_pack(keys[c]) for c in chosen], pa.binary()),
                     pa.array([np.bincount(owner[c], minlength=len(sizes)).astype(np.uint32).tobytes() for c in chosen],
                              pa.binary()),
                     pa.array([batch.column(0).to_pylist()] + [None] * (tasks - 1), pa.list_(pa.int64()))],
                    ["task", "batch", "keys", "sizes", "ids"])

        def look_up(model: pa.Table, sent: pa.Table) -> pa.Table:
            seen = _unpack(model["keys"])
            left = np.append(_join(model["left"], np.float32), 0)
            words = _join(model["words"], np.uint64)
            counts = np.concatenate([_join(model["word_counts"], np.float64), totals[0, CONTEXTS:], [0]])
            tables = np.concatenate([_join(model["word_tables"], np.float64), totals[1, CONTEXTS:], [0]])
            # A draw beyond all known words is the outcome "unknown".
            overall = np.where(counts > 0, tables - discount, strength + discount * distinct) / served
            base = np.log10((counts + 0.5) / (tokens + 0.5 * (distinct + 1)))
            out = []
            for row in range(len(sent)):
                sizes = np.frombuffer(sent["sizes"][row].as_buffer(), dtype=np.uint32)
                owner = np.repeat(np.arange(len(sizes)), sizes)
                keys, which = np.unique(_unpack([sent["keys"][row]]), return_inverse=True)
                context, word = (keys & _CONTEXT_MASK).astype(np.int64), keys >> np.uint64(CONTEXT_BITS)
                shared, own = _find(word, common), _find(word, words)
                word = np.where(shared >= 0, len(words) + shared, np.where(own >= 0, own, len(counts) - 1))
                chance = (left[_find(keys, seen)] + (strength + discount * totals[1, context]) * overall[word]) / (
                    strength + totals[0, context])
                out.append([np.bincount(owner, values[which], len(sizes)).tobytes()
                            for values in (np.log10(chance), base[word], (counts[word] > 0).astype(np.float64))]
                           + [sizes.astype(np.float64).tobytes()])
            return pa.table([sent["batch"], *(pa.array([o[i] for o in out], pa.binary()) for i in range(4)), sent["ids"]],
                            ["batch", "score", "base", "known", "size", "ids"])

        def gather(table: pa.Table) -> pa.Table:
            ids = next(i for i in table["ids"] if i.is_valid).values
            score, base, known, size = (sum(np.frombuffer(v.as_buffer(), dtype=np.float64) for v in table[name])
                                        for name in ("score", "base", "known", "size"))
            return pa.table([ids, pa.array(size.astype(np.int64)), pa.array(known.astype(np.int64)), pa.array(base),
                             pa.array(score)], ["id", "n_tokens", "n_known", "base_score", "score"])

        rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        sent = rows.mapInArrow(send, "task int, batch long, keys binary, sizes binary, ids array<long>")
        answers = self.parts.groupBy("task").cogroup(sent.groupBy("task")).applyInArrow(
            look_up, "batch long, score binary, base binary, known binary, size binary, ids array<long>")
        return answers.groupBy("batch").applyInArrow(
            gather, "id long, n_tokens long, n_known long, base_score double, score double"
        ).withColumnRenamed("id", id_col)


def _add_up(arrays: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Sum of equally shaped packed arrays: first per task, then slice by slice."""
    slices = 32

    def split(batches):
        total = np.zeros(shape[0] * shape[1])
        for batch in batches:
            for value in batch.column(0):
                total += np.frombuffer(value.as_buffer(), dtype=np.float64)
        parts = [p.tobytes() for p in np.array_split(total, slices)]
        yield pa.RecordBatch.from_arrays([pa.array(range(slices), pa.int32()), pa.array(parts, pa.binary())], ["part", "v"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(v.as_buffer(), dtype=np.float64) for v in table["v"])
        return pa.table([table["part"][:1], pa.array([total.tobytes()], pa.binary())], ["part", "v"])

    rows = arrays.mapInArrow(split, "part int, v binary").groupBy("part").applyInArrow(add, "part int, v binary").collect()
    if not rows:
        return np.zeros(shape)
    return np.concatenate([np.frombuffer(r["v"], dtype=np.float64) for r in sorted(rows)]).reshape(shape)


def score_documents(docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text",
                    **options) -> DataFrame:
    """Fit on the rows where ``learn_from`` holds and score every row, with train_tokens added."""
    model = PitmanYorModel.fit(docs.filter(learn_from), text_col, **options)
    return model.score(docs, id_col, text_col).withColumn("train_tokens", F.lit(model.tokens).cast("long"))
