"""Named Parquet tables in a folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from strata.session import join_path
from strata.sources.storage import data_files


class MissingInputError(FileNotFoundError):
    """An input table or an earlier layer is not where it should be."""


class InvalidInputError(ValueError):
    """Input data doesn't fit its declared schema."""


def table_path(tables_dir: str, name: str) -> str:
    return join_path(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named table; a missing table fails with its name and folder."""
    path = table_path(tables_dir, name)
    if "://" not in path and not os.path.exists(path):
        raise MissingInputError(f"No input table '{name}' in {tables_dir} (expected {path}).")
    return spark.read.parquet(path)


def _code_identity() -> str:
    """Digest of the source that derives layers, so layers built by other code are not reused."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    h = hashlib.sha1()
    for part in ("functions", "operators", "plans", "sources"):
        for f in sorted(os.listdir(os.path.join(root, part))):
            if f.endswith(".py"):
                with open(os.path.join(root, part, f), "rb") as fh:
                    h.update(f.encode())
                    h.update(fh.read())
    return h.hexdigest()


CODE_IDENTITY = _code_identity()


def fingerprint(spark: SparkSession, tables_dir: str, names: list[str], *settings: str) -> str:
    """Short identity of a set of input tables, the code that derives layers from them, and its settings.

    Every data file counts with its path, size and modification time, wherever
    the table is stored. Published layers are stored under this identity, so
    they are never reused after the input, the library or a setting changed.
    """
    h = hashlib.sha1()
    h.update(CODE_IDENTITY.encode())
    h.update(repr(settings).encode())
    for n in sorted(names):
        p = table_path(tables_dir, n)
        h.update(repr((p, data_files(spark, p))).encode())
    return h.hexdigest()[:16]
