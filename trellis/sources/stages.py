"""Stored stages: intermediate results written to Parquet and read back.

A stage cuts the lineage of an iterative job and lets a stopped job resume:
a stage counts as complete only once its commit marker exists (see
:mod:`trellis.sources.commits`), so a half-written stage is never reused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trellis.sources import commits, storage


def save_stage(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Commit ``df`` as stage ``name`` of ``folder`` (once) and read it back."""
    return df.sparkSession.read.parquet(commits.commit(df, folder, name))


def load_stage(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """The committed stage ``name`` of ``folder``, else None."""
    path = commits.committed(spark, folder, name)
    return spark.read.parquet(path) if path else None


def checkpoint(df: DataFrame, name: str = "stage") -> DataFrame:
    """Cut the lineage of ``df`` by writing it once to a new folder below the checkpoint root.

    The rows are stored as Parquet on the shared checkpoint storage and read
    back, so they survive the loss of any executor.  Unlike
    ``Dataset.checkpoint``, which runs the plan once to count and again to
    write, the plan runs once.
    """
    from trellis.config import work_dir

    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


class Latest:
    """The state of an iterative job, of which only the newest version stays on the disk.

    :meth:`keep` stores a version like :func:`checkpoint` and then removes the
    one that it stored before, so frames read from that one must be done with.
    """

    def __init__(self, name: str) -> None:
        self.name = name
        self._path: str | None = None

    def keep(self, df: DataFrame) -> DataFrame:
        from trellis.config import work_dir

        spark, path = df.sparkSession, work_dir(df.sparkSession, self.name)
        # Spark deletes the shuffle files of past rounds once their plans are collected as garbage.
        spark.sparkContext._jvm.System.gc()
        df.write.parquet(path)
        self.drop(spark)
        self._path = path
        return spark.read.parquet(path)

    def drop(self, spark: SparkSession) -> None:
        """Remove the stored version, if there is one."""
        if self._path:
            storage.remove_folder(spark, self._path)
            self._path = None
