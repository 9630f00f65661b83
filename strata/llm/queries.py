"""Training-data jobs over a folder of tables: each reads its whole table and applies one operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import exact_dedup, length_buckets, license_scan, near_copies, nearest, pitman_yor, source_mix, token_counts
from strata.llm.language_id import LanguageModel
from strata.llm.sampling import sample_per_group
from strata.llm.toxicity import ToxicityModel
from strata.llm.whitening import whiten
from strata.sources.tables import read_table

#: Documents of either label that the toxicity model learns from.
LABELLED_TEXTS = 6000

#: DuckDB statement of ``exact_copies``.
EXACT_COPIES_SQL = r"""
WITH t AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER (PARTITION BY text_sha256 ORDER BY chars DESC, doc_id) = 1 AS kept,
       text_sha256
FROM t
"""


def _fold(n: int) -> Column:
    """A document's fold out of n, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest other embeddings of every hundredth one."""
    found = nearest.nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
    return found.select("query_id", "rank", F.col("neighbour_id").alias("vec_id"), F.col("distance").alias("score"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a training mix takes when sources are weighted 5, 2, 1 in turn."""
    taken = source_mix.take_documents(read_table(spark, tables_dir, "documents"))
    return taken.select("doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
                        F.col("mix_target").alias("target"),
                        (F.col("mix_size") * F.col("mix_copies")).cast("long").alias("taken"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model of four fifths of them."""
    held_out = _fold(5) == 1
    scored = pitman_yor.score_documents(read_table(spark, tables_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are exact copies of another, and which copy stays."""
    return exact_dedup.mark_copies(read_table(spark, tables_dir, "documents"))


def packed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The padded batch that every piece of every document is packed into."""
    return length_buckets.pack_documents(read_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three quarters of them."""
    docs, held_out = read_table(spark, tables_dir, "documents"), _fold(4) == 2
    labels = read_table(spark, tables_dir, "labels").filter(~held_out).select("doc_id", "toxic")
    # At most LABELLED_TEXTS ids per label, so only those documents are picked out, without a shuffle of texts.
    labels = F.broadcast(sample_per_group(labels.filter("toxic IN (0, 1)"), "toxic", "doc_id", LABELLED_TEXTS))
    scored = ToxicityModel.fit(docs.join(labels, "doc_id")).score(docs)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document under a public unigram vocabulary."""
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"))


def license_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return license_scan.scan_licenses(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the labels of three quarters of them."""
    docs, held_out = read_table(spark, tables_dir, "documents"), _fold(4) == 2
    guess = LanguageModel.fit(docs.filter(~held_out)).predict(F.col("text"))
    return (docs.select("doc_id", held_out.alias("held_out"), guess.alias("guess"))
            .select("doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score"))


def near_copy_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copies.near_copy_groups(read_table(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four leading whitened components of every embedding, one row each."""
    rows = whiten(read_table(spark, tables_dir, "embeddings"))
    parts = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "part")
    return rows.select("vec_id", "n", "deviation", "identity_error", parts).select(
        "vec_id", (F.col("place") + 1).cast("int").alias("component"), "n", "deviation",
        "part.whitened", "part.explained", "identity_error")
