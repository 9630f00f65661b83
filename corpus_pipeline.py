"""From raw documents to packed training batches.

``run`` keeps documents in a recognised language, drops exact and near copies,
mixes the sources to target weights and packs the mix into batches. Every
stage works on all rows its predecessor kept and is stored before the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import exact_dedup, length_buckets, near_copies, source_mix
from strata.llm.language_id import LanguageModel
from strata.llm.store import materialize
from strata.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is clear; texts without letters or torn between languages go.

    With no labelled document to learn from, every text with a letter stays.
    """
    model = LanguageModel.fit(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    guess = model.predict(F.col("text"))
    return (docs.withColumn("_guess", guess)
            .filter((F.col("_guess.lang") != "und") & (F.col("_guess.score") >= 0.5)).select(docs.columns))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of the weighted mix; a document taken several times is repeated."""
    return source_mix.mixed_documents(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The batch of every piece of every document."""
    return length_buckets.pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("mix", mix_sources),
    ("pack", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
