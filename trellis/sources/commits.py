"""Write-once stages with commit markers.

A stage is written to a new folder ``<name>-<id>`` and then committed by
creating the marker ``_commits/<name>``, which holds the folder's path.
Markers are created, never overwritten, so a committed stage is never
replaced, and an attempt that failed before its marker is simply ignored
(its folder is left in place, not deleted).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.sources import storage


def _marker(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/_commits/{name}"


def committed(spark: SparkSession, folder: str, name: str) -> str | None:
    """Data path of the committed stage ``name`` in ``folder``, or None."""
    return storage.read_marker(spark, _marker(folder, name))


def commit(df: DataFrame, folder: str, name: str) -> str:
    """Write ``df`` as stage ``name`` of ``folder`` unless already committed; return its data path."""
    spark = df.sparkSession
    done = committed(spark, folder, name)
    if done is not None:
        return done
    path = f"{folder.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    storage.create_marker(spark, _marker(folder, name), path)
    return path


def committed_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of all committed stages of ``folder``."""
    return storage.list_children(spark, f"{folder.rstrip('/')}/_commits")


def fingerprint(df: DataFrame) -> str:
    """Row count and order-free checksum of ``df``, equal for equal rows however they are stored."""
    row = df.agg(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()
    return f"{row[0]}:{row[1]};"


def claim(spark: SparkSession, folder: str, mark: str) -> None:
    """Tie a stage folder to the input that ``mark`` stands for; fail if it holds the stages of another."""
    path = f"{folder.rstrip('/')}/_input"
    held = storage.read_marker(spark, path)
    if held is None:
        storage.create_marker(spark, path, mark)
    elif held != mark:
        raise ValueError(f"{folder} holds stages of a different input")
