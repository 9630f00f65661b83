"""The shapes exercise: count nulls, fill names and colours, list large shapes,
average size per colour. Every function takes ``(spark, tables_dir)`` and
reads ``shapes``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.stats import null_counts
from strata.session import join_path, shared_root
from strata.sources.layers import write_layer
from strata.sources.tables import fingerprint, read_table

SHAPES = "shapes"
# Labels that replace a missing shape name and a missing colour.
FILL_LABELS = {"figura": "Sin figura", "color": "Sin color"}
LARGE_CM = 90.0


def shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SHAPES)


def fill_labels(df: DataFrame, labels: dict[str, str] = FILL_LABELS) -> DataFrame:
    """Replace nulls with fixed labels; blanks and odd case stay as they are."""
    return df.fillna(labels)


def larger_than(df: DataFrame, threshold: float = LARGE_CM) -> DataFrame:
    """Rows strictly larger than ``threshold`` cm; a null size drops out."""
    return df.where(F.col("tamano_cm") > F.lit(threshold))


def mean_size_by_color(df: DataFrame) -> DataFrame:
    """Mean non-null size per exact colour value."""
    return df.groupBy("color").agg(F.avg("tamano_cm").alias("mean_size"))


def shapes_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing shape names, colours and sizes."""
    return null_counts(shapes(spark, tables_dir), ["figura", "color", "tamano_cm"])


def shapes_fill_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shapes with missing names and colours labelled."""
    return fill_labels(shapes(spark, tables_dir))


def shapes_large(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filled shapes larger than 90 cm."""
    return larger_than(fill_labels(shapes(spark, tables_dir)))


def shapes_mean_size_by_color(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean size per colour over every filled shape."""
    return mean_size_by_color(fill_labels(shapes(spark, tables_dir)))


def shapes_exercise_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The exercise end to end; returns the mean size per colour.

    Writes, under ``out_dir``, the null counts before filling and after each
    fill, and the list of large shapes. The filter does not restrict the
    averages: every filled row counts.
    """
    if out_dir is None:
        out_dir = join_path(shared_root(spark), "strata", "shapes", fingerprint(spark, tables_dir, [SHAPES]), "run")
    raw = shapes(spark, tables_dir)
    cols = ["figura", "color", "tamano_cm"]
    names_filled = raw.fillna({"figura": FILL_LABELS["figura"]})
    both_filled = names_filled.fillna({"color": FILL_LABELS["color"]})
    write_layer(null_counts(raw, cols), join_path(out_dir, "nulls_before"))
    write_layer(null_counts(names_filled, cols), join_path(out_dir, "nulls_after_figura"))
    write_layer(null_counts(both_filled, cols), join_path(out_dir, "nulls_after_color"))
    write_layer(larger_than(both_filled), join_path(out_dir, "large"))
    write_layer(mean_size_by_color(both_filled), join_path(out_dir, "mean_size_by_color"))
    return spark.read.parquet(join_path(out_dir, "mean_size_by_color"))
