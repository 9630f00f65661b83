"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from strata.session import join_path, shared_root


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write a table once to the shared folder and read it back.

    Later steps reuse the rows without repeating the work, from storage that
    outlives any executor.
    """
    spark = df.sparkSession
    path = join_path(shared_root(spark), f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
