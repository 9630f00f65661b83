"""Small file-system helpers that work for any Hadoop-supported path."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """Names of the files directly inside ``folder`` ending in ``suffix``, sorted.

    Lists only names (metadata), never contents.
    """
    fs, jpath = _fs_and_path(spark, folder)
    if not fs.exists(jpath):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(jpath) if st.isFile()]
    return sorted(n for n in names if n.endswith(suffix))


def data_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Path, size and modification time of every file under ``path`` (or of the file itself), sorted.

    Reads metadata only, on any file system and at any folder depth.
    """
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    found, files = [], fs.listFiles(jpath, True)
    while files.hasNext():
        st = files.next()
        found.append((st.getPath().toString(), int(st.getLen()), int(st.getModificationTime())))
    return sorted(found)
