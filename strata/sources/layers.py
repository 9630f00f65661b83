"""Writing and reading warehouse layers (Parquet folders) and reports (CSV)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from strata.sources.tables import InvalidInputError, MissingInputError


def write_layer(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a table as Parquet, replacing whatever an earlier run left there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_layer_counted(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Write a table like ``write_layer`` and return how many rows were written.

    The count is gathered by the write job itself (an observed metric), so no
    second pass over the data is needed.
    """
    seen = Observation(f"rows_{uuid.uuid4().hex}")
    write_layer(df.observe(seen, F.count(F.lit(1)).alias("rows")), path, partition_by)
    return int(seen.get["rows"])


def replace_if_valid(df: DataFrame, path: str, staging: str, problem_col: str = "_problem") -> None:
    """Replace a table by ``df`` without its problem column, unless that names a problem.

    The rows are written to the new folder ``staging`` first and judged by
    that same job. If any has a problem, the run fails with the first one in
    text order and the previous table stays.
    """
    seen = Observation(f"problems_{uuid.uuid4().hex}")
    df.observe(seen, F.min(problem_col).alias("first")).drop(problem_col).write.parquet(staging)
    first = seen.get["first"]
    if first is not None:
        raise InvalidInputError(first)
    write_layer(df.sparkSession.read.parquet(staging), path)


def read_layer(spark: SparkSession, path: str, produced_by: str) -> DataFrame:
    """Read a layer written by an earlier step.

    When it is missing, the error names the step that writes it, so the
    operator knows what to run first.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise MissingInputError(
                f"No table at {path}. Run the {produced_by} step first."
            ) from exc
        raise


def write_csv_report(df: DataFrame, path: str) -> None:
    """Write a small report as one CSV file with a header.

    Only for reports whose size is fixed by their definition (one row per
    check), which is why a single output task is fine.
    """
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
