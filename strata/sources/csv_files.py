"""Reading CSV files from a folder, with lineage and a file-order row id.

Files are read as text columns (Spark's CSV reader with ``""`` as the escape
of a quote), fields equal to a null token become null, and column types are
inferred in one aggregate (bigint, then double, then string). All files must
share the first file's header; a file whose header differs fails the read
instead of shifting columns.

``_row_id`` follows file name, then position in the file: each row's split
start (``_metadata.file_block_start``) and its position inside the split give
a total order without reading any file whole, and the dense numbering cuts
it into one bucket per split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import NULL_TOKENS
from strata.operators.ordinals import number_rows
from strata.session import join_path
from strata.sources.landing import _typed, infer_types
from strata.sources.storage import list_files
from strata.sources.tables import MissingInputError


def csv_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the ``*.csv`` files directly in ``folder``, in name (byte) order."""
    return [join_path(folder, n) for n in list_files(spark, folder, ".csv")]


def first_csv(spark: SparkSession, folder: str) -> str:
    """The first ``*.csv`` file of ``folder`` by name; fails clearly when there is none."""
    files = csv_files(spark, folder)
    if not files:
        raise MissingInputError(f"No CSV file in {folder}.")
    return files[0]


def read_csv_typed(spark: SparkSession, paths: list[str], run_at: str,
                   tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Typed rows of CSV files with ``_row_id``, ``_source_file`` and ``_ingested_at``."""
    if not paths:
        raise MissingInputError("No CSV file to read.")
    header = spark.read.option("header", True).option("escape", '"').csv(paths[0]).columns
    schema = ", ".join(f"`{c}` string" for c in header)
    raw = (spark.read.option("header", True).option("escape", '"').option("enforceSchema", False)
           .option("nullValue", "\u0000").schema(schema).csv(paths))
    located = raw.select(
        *header,
        F.col("_metadata.file_name").alias("_source_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    cleaned = located.select(
        *[F.when(~F.col(c).isin(*tokens), F.col(c)).alias(c) for c in header],
        "_source_file", "_split", "_pos")
    kinds = infer_types(cleaned, header)
    typed = cleaned.select(*[_typed(F.col(c), kinds[c]).alias(c) for c in header], "_source_file", "_split", "_pos")
    numbered = number_rows(
        typed,
        copy_key=["_source_file", "_split", "_pos"],
        order=["_source_file", "_split", "_pos"],
        buckets={"_b_file": F.col("_source_file"), "_b_split": F.col("_split")},
        bucket_order=["_b_file", "_b_split"],
        out_col="_row_id",
    )
    return numbered.select(F.col("_row_id").cast("long"), *header, "_source_file",
                           F.lit(run_at).alias("_ingested_at"))


def read_first_csv(spark: SparkSession, folder: str, run_at: str) -> DataFrame:
    """The single-file ingest: only the first CSV of the folder by name."""
    return read_csv_typed(spark, [first_csv(spark, folder)], run_at)


def read_csv_folder(spark: SparkSession, folder: str, run_at: str) -> DataFrame:
    """Every CSV of the folder as one typed table with a folder-wide row id."""
    return read_csv_typed(spark, csv_files(spark, folder), run_at)
