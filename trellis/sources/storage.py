"""File-system helpers through Hadoop's FileSystem API, so paths may be local, HDFS or object stores."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed Spark write (its ``_SUCCESS`` marker)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty when missing)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(p))


def create_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file at ``path``; fails if it exists, so a marker is never replaced."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    jvm = spark.sparkContext._jvm
    text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return str(text)


def write_bytes(spark: SparkSession, path: str, data: bytes, piece: int = 1 << 22) -> None:
    """Create a file at ``path``, which must not exist yet, with ``data``."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, False)
    for start in range(0, len(data), piece):
        out.write(bytearray(data[start : start + piece]))
    out.close()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder with all that it holds; only for folders that the caller made in the same run."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)
