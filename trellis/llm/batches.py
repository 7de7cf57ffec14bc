"""Small helpers for functions that run on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from trellis.sources.stages import checkpoint

#: Rows handled between two outputs, so that a batch of long texts never doubles in memory at once.
SLICE = 256
_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def stored(df: DataFrame, name: str, rows: int = SLICE) -> DataFrame:
    """:func:`checkpoint` with at most ``rows`` rows in each Arrow batch, for functions on rows that can be large."""
    conf = df.sparkSession.conf
    before = conf.get(_ROWS)
    conf.set(_ROWS, str(min(rows, int(before))))
    try:
        return checkpoint(df, name)
    finally:
        conf.set(_ROWS, before)
