"""Stream sources, keyed tables kept by micro-batches, and running a query to the end of its input.

A keyed table is a log of changes: every batch appends only the rows of the
keys that it touched, and a reader combines the rows of each key.  At intervals
the log is folded into a full table, from which later reads start.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from trellis.sources import commits


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, pattern: str | None = None,
                files_per_batch: int | None = None, fmt: str = "parquet") -> DataFrame:
    """A stream of the files landing in ``folder`` (optionally only names matching ``pattern``)."""
    reader = spark.readStream.schema(schema).format(fmt)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(folder)


def run_to_end(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Start ``writer`` with ``checkpoint_dir``, process everything available, then stop."""
    query = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


#: Batch that a row of a keyed table's log comes from.
BATCH = "_batch"
#: Batches whose changes are read one by one before they are folded into a full table.
FOLD_EVERY = 20


def latest(column: str) -> str:
    """Combining rule: the value of the newest change, which may be null."""
    return f"max_by(struct({column}), {BATCH}).{column}"


def read_keyed(spark: SparkSession, table_dir: str, schema: str, keys: Sequence[str], combine: dict[str, str],
               through: int | None = None) -> DataFrame:
    """The keyed table of ``schema`` as it stood after batch ``through`` (by default the newest).

    ``combine`` has the SQL aggregate that makes each other column from the rows
    of a key; null is a key like any other.  Rules must give the same when some
    of the rows were combined before, as sums, maxima and :func:`latest` do.
    """
    held: dict[str, list[int]] = {"full": [], "changes": []}
    for name in commits.committed_names(spark, table_dir):
        kind, _, batch = name.partition("-")
        if through is None or int(batch) <= through:
            held[kind].append(int(batch))
    start = max(held["full"], default=-1)
    names = [f"full-{start}"] * (start >= 0) + [f"changes-{b}" for b in sorted(held["changes"]) if b > start]
    columns = spark.createDataFrame([], schema).columns
    if not names:
        return spark.createDataFrame([], schema)
    log = spark.read.schema(f"{schema}, {BATCH} BIGINT").parquet(*(commits.committed(spark, table_dir, n) for n in names))
    return log.groupBy(*keys).agg(*(F.expr(rule).alias(name) for name, rule in combine.items())).select(*columns)


def append_changes(table_dir: str, schema: str, keys: Sequence[str], combine: dict[str, str],
                   changes: Callable[[DataFrame], DataFrame] | None = None, fold_every: int = FOLD_EVERY):
    """A ``foreachBatch`` function that appends what a batch changes to a keyed table.

    ``changes`` makes the changed rows from the batch, by default the batch
    itself.  A batch replayed after a restart finds its changes committed and
    is not applied again.  Every ``fold_every`` batches the table is written in full.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def commit(rows: DataFrame, kind: str) -> None:
            commits.commit(rows.withColumn(BATCH, F.lit(batch_id).cast("bigint")), table_dir, f"{kind}-{batch_id}")

        commit(changes(batch) if changes else batch, "changes")
        if (batch_id + 1) % fold_every == 0:
            commit(read_keyed(spark, table_dir, schema, keys, combine, through=batch_id), "full")

    return apply


def with_state_store(spark: SparkSession, provider: str | None):
    """Context manager setting the state store provider for queries started inside it."""
    import contextlib

    key = "spark.sql.streaming.stateStore.providerClass"

    @contextlib.contextmanager
    def ctx():
        if provider is None:
            yield
            return
        old = spark.conf.get(key, None)
        spark.conf.set(key, provider)
        try:
            yield
        finally:
            if old is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, old)

    return ctx()


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def both_present() -> F.Column:
    return F.col("src").isNotNull() & F.col("dst").isNotNull()
