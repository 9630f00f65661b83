"""Mixing text sources to target shares by weighted sampling without replacement.

Each document draws an exponential key divided by its quality weight
(Efraimidis-Spirakis), and a source is read in key order: whole epochs first,
then documents until the rest of its token budget is filled. The position
where a source's budget ends is found from sums over key ranges, so no task
ever sorts a whole source. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.store import materialize

#: Key ranges per source in each of the two narrowing steps.
RANGES = 1024
#: Quality weights lie between this and 1.
LEAST_WEIGHT = 0.25


def word_count(text: Column) -> Column:
    """Number of words separated by ASCII white space (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def text_quality(text: Column) -> Column:
    """A weight from 0.25 to 1 that falls with the share of unusual symbols in a text."""
    odd = F.length(F.regexp_replace(text, r"[\p{L}\s.,;:!?'\"()-]+", ""))
    share = odd / F.greatest(F.length(text), F.lit(1))
    return F.coalesce(F.greatest(1 - 3 * share, F.lit(LEAST_WEIGHT)), F.lit(LEAST_WEIGHT))


def sampling_position(id_col: Column, weight: Column, seed: int) -> Column:
    """Exponential key / weight, mapped in order onto [0, 1) with bounded density."""
    uniform = (F.shiftrightunsigned(F.xxhash64(id_col, F.lit(seed)), 11) + 1) / F.lit(float(1 << 53))
    return F.least(1 - F.pow(uniform, LEAST_WEIGHT / weight), F.lit(1 - 2.0 ** -53))


def target_sizes(sources: DataFrame, weights: tuple[float, ...], most_epochs: float) -> DataFrame:
    """Add each source's target: the total shared by weight, at most ``most_epochs`` times its size.

    Sources in code point order (null last) take the weights in turn. What a
    capped source cannot take goes to the others by weight; sorted by
    cap / weight, the first source whose share fits its cap fixes the level
    of all uncapped ones. The windows run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                        (F.row_number().over(by_name) - 1) % len(weights) + 1)
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    earlier = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (
        sources.withColumn("share", turn)
        .withColumn("cap", most_epochs * F.col("source_size"))
        .withColumn("room", F.col("cap") / F.col("share"))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("level", (F.col("total") - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0)))
                    / F.sum("share").over(onward))
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("room") * (1 + 1e-12),
                                          F.struct("room", "level"))).over(everything)["level"])
        .withColumn("target", F.least("cap", F.col("level") * F.col("share")))
        .select("source", "source_size", "target")
    )


def _narrow(items: DataFrame, budgets: DataFrame, digit: Column) -> DataFrame:
    """For each source, the key range in which its budget ends, and what is left of the budget there."""
    sums = (items.join(budgets, F.col("source").eqNullSafe(F.col("b_source")))
            .withColumn("digit", digit)
            .groupBy("b_source", "digit").agg(F.sum("size").alias("size"), F.first("left").alias("left")))
    before = Window.partitionBy("b_source").orderBy("digit")
    return (sums.withColumn("upto", F.sum("size").over(before))
            .filter((F.col("upto") - F.col("size") <= F.col("left")) & (F.col("left") < F.col("upto")))
            .select("b_source", "digit", (F.col("left") - F.col("upto") + F.col("size")).alias("left")))


def mix_plan(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_epochs: float = 3.0,
             seed: int = 17, id_col: str = "doc_id", text_col: str = "text",
             source_col: str = "source") -> DataFrame:
    """One row per source: its size, target, whole epochs, and the last document of the partial epoch.

    ``cut`` is the (position, id) of that document, null when no partial epoch
    is taken.
    """
    items = materialize(docs.select(
        F.col(source_col).alias("source"), F.col(id_col).alias("id"),
        word_count(F.col(text_col)).alias("size"),
        sampling_position(F.col(id_col), text_quality(F.col(text_col)), seed).alias("position")), "mix-items")
    sources = target_sizes(items.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_epochs)
    sources = materialize(
        sources.withColumn("epochs", F.when(F.col("source_size") > 0,
                                            F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(F.lit(0)))
        .withColumn("left", F.greatest(F.col("target") - F.col("epochs") * F.col("source_size"), F.lit(0.0))),
        "mix-sources")
    budgets = sources.filter("source_size > 0").select(F.col("source").alias("b_source"), "left")
    coarse = _narrow(items, budgets, F.floor(F.col("position") * RANGES))
    in_coarse = (F.col("source").eqNullSafe(F.col("b_source"))) & (F.floor(F.col("position") * RANGES) == F.col("digit"))
    part = items.join(coarse.withColumnRenamed("left", "_left"), in_coarse).select(items["*"])
    fine = materialize(_narrow(part, coarse.select("b_source", "left"), F.floor(F.col("position") * RANGES ** 2)),
                       "mix-ranges")
    in_order = Window.partitionBy("source").orderBy("position", "id", "size")
    in_fine = (F.col("source").eqNullSafe(F.col("b_source"))) & (F.floor(F.col("position") * RANGES ** 2) == F.col("digit"))
    # The document at the boundary is taken when that brings the total nearer to the target.
    last = (items.join(fine, in_fine)
            .withColumn("upto", F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .filter(F.col("upto") - F.col("size") / 2 <= F.col("left"))
            .groupBy("b_source").agg(F.max(F.struct("position", "id")).alias("last")))
    start = fine.select(F.col("b_source").alias("f_source"), (F.col("digit") / RANGES ** 2).alias("from"))
    return (
        sources.join(start, F.col("source").eqNullSafe(F.col("f_source")), "left")
        .join(last, F.col("source").eqNullSafe(F.col("b_source")), "left")
        .select("source", "source_size", "target", "epochs",
                F.coalesce(F.col("last.position"), F.col("from")).alias("cut_position"),
                F.col("last.id").alias("cut_id"))
    )


def take_documents(docs: DataFrame, seed: int = 17, id_col: str = "doc_id", text_col: str = "text",
                   source_col: str = "source", **options) -> DataFrame:
    """Add to each document how often the mix takes it, with its size and its source's figures.

    New columns: mix_size, mix_source_size, mix_target and mix_copies. A null
    source is a source of its own, a null text has size 0, and rows that repeat
    an id are drawn together. Reruns over the same rows agree.
    """
    plan = materialize(mix_plan(docs, seed=seed, id_col=id_col, text_col=text_col, source_col=source_col, **options),
                       "mix-plan").select(F.struct("*").alias("mix_plan"))
    position = sampling_position(F.col(id_col), text_quality(F.col(text_col)), seed)
    before_cut = (F.col("mix_position") < F.col("mix_plan.cut_position")) | (
        (F.col("mix_position") == F.col("mix_plan.cut_position")) & (F.col(id_col) <= F.col("mix_plan.cut_id")))
    return (
        docs.withColumn("mix_size", word_count(F.col(text_col)))
        .withColumn("mix_position", position)
        .join(plan, F.col(source_col).eqNullSafe(F.col("mix_plan.source")))
        .select(*docs.columns, "mix_size",
                F.col("mix_plan.source_size").alias("mix_source_size"),
                F.col("mix_plan.target").alias("mix_target"),
                (F.col("mix_plan.epochs") + F.coalesce(before_cut, F.lit(False)).cast("int")).alias("mix_copies"))
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix: each row as often as the mix takes it, empty ones left out."""
    taken = take_documents(docs, **options).filter("mix_size > 0 AND mix_copies > 0")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("mix_copies").cast("int")))).select(docs.columns)
