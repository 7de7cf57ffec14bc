"""Streaming jobs: degree histogram, deduplication, daily arrivals, out-degree upserts, scoring and ingest.

Each ``run_*`` function takes a stream and the folders it owns (output and
checkpoint), runs the query over all available input and returns the
resulting table as a batch DataFrame.  Re-running with the same folders
after a stop continues from the checkpoint without losing or repeating
input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.operators import kmeans as K
from trellis.sources import lines as L
from trellis.sources import commits
from trellis.streaming.common import ROCKSDB, append_changes, both_present, latest, read_keyed, run_to_end, with_state_store

#: Keyed tables: schema, key and how the changes of a key combine.
DEGREES = ("src BIGINT, degree BIGINT", ["src"], {"degree": latest("degree")})
ARRIVALS = ("day DATE, rows BIGINT, edges BIGINT", ["day"], {"rows": latest("rows"), "edges": latest("edges")})
OUT_DEGREES = (
    "id BIGINT, rows BIGINT, degree BIGINT, last_added_at TIMESTAMP", ["id"],
    {"rows": "sum(rows)", "degree": "sum(degree)", "last_added_at": "max(last_added_at)"},
)


def run_degree_histogram(edges: DataFrame, table_dir: str, checkpoint_dir: str) -> DataFrame:
    """Out-degree histogram of a stream of edges.

    Per-source degrees live in the query's state store (checkpointed); each
    batch emits the sources it changed with their new totals, which are
    appended to a per-source table.  The histogram is the table grouped
    by degree, so it is exact after any batching and any restart.
    """
    spark = edges.sparkSession
    degrees = edges.groupBy("src").agg(F.count("dst").alias("degree"))
    writer = degrees.writeStream.outputMode("update").foreachBatch(append_changes(table_dir, *DEGREES))
    with with_state_store(spark, ROCKSDB):
        run_to_end(writer, checkpoint_dir)
    table = read_keyed(spark, table_dir, *DEGREES)
    return table.groupBy("degree").agg(F.count("*").alias("nodes"))


def run_edge_dedup(edges: DataFrame, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """Each distinct (src, dst, added_at) row appended once to a Parquet table.

    Copies may arrive at any later time, so the seen rows are kept without
    a watermark in a RocksDB state store (on disk, checkpointed); the file
    sink commits each batch exactly once.
    """
    spark = edges.sparkSession
    writer = edges.dropDuplicates(["src", "dst", "added_at"]).writeStream.format("parquet").option("path", out_dir)
    with with_state_store(spark, ROCKSDB):
        run_to_end(writer, checkpoint_dir)
    return spark.read.schema(edges.schema).parquet(out_dir)


def utc_day(column: str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    micros, day = F.unix_micros(column), 86_400_000_000
    return F.date_from_unix_date(((micros - F.pmod(micros, F.lit(day))) / day).cast("int"))


def run_daily_arrivals(edges: DataFrame, table_dir: str, checkpoint_dir: str) -> DataFrame:
    """(day, rows, edges) per UTC day of added_at; late rows update their own day.

    No watermark: a row is never dropped for lateness.  The state holds one
    row per calendar day.
    """
    spark = edges.sparkSession
    daily = edges.groupBy(utc_day("added_at").alias("day")).agg(
        F.count("*").alias("rows"), F.count(F.when(both_present(), 1)).alias("edges")
    )
    writer = daily.writeStream.outputMode("update").foreachBatch(append_changes(table_dir, *ARRIVALS))
    run_to_end(writer, checkpoint_dir)
    return read_keyed(spark, table_dir, *ARRIVALS)


def out_degree_changes(batch: DataFrame) -> DataFrame:
    """What a batch of edges adds to each of its sources."""
    return (
        batch.where(F.col("src").isNotNull())
        .groupBy(F.col("src").alias("id"))
        .agg(F.count("*").alias("rows"), F.count("dst").alias("degree"), F.max("added_at").alias("last_added_at"))
    )


def run_out_degree_upsert(edges: DataFrame, table_dir: str, checkpoint_dir: str) -> DataFrame:
    """Merge every batch of edges into a per-source table (rows, degree, last_added_at)."""
    writer = edges.writeStream.foreachBatch(append_changes(table_dir, *OUT_DEGREES, changes=out_degree_changes))
    run_to_end(writer, checkpoint_dir)
    return read_keyed(edges.sparkSession, table_dir, *OUT_DEGREES)


def run_nearest_centroid(points: DataFrame, centroids: K.Centroids, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """Score arriving points against fixed centroids; each point is appended once."""
    spark = points.sparkSession
    scored = K.assign(K.valid_points(points).select("point_id", "x", "y"), centroids).select("point_id", "cid", "distance")
    run_to_end(scored.writeStream.format("parquet").option("path", out_dir), checkpoint_dir)
    return spark.read.schema("point_id BIGINT, cid BIGINT, distance DOUBLE").parquet(out_dir)


def run_edge_ingest(lines: DataFrame, table_dir: str, quarantine_dir: str, checkpoint_dir: str) -> DataFrame:
    """Parse arriving edge-list lines (file, line_no, line); valid edges appended, invalid quarantined.

    The stream's checkpoint records which landed files were read, so each is
    ingested once; the lines of one source file may arrive in any number of
    them.  Every batch commits its valid rows and its rejects as write-once
    stages named after the batch id, and a replayed batch finds them committed.
    """
    spark = lines.sparkSession

    def ingest(batch: DataFrame, batch_id: int) -> None:
        name, classified = f"batch-{batch_id}", L.classify_edge_lines(batch)
        commits.commit(classified.where("reason IS NULL").select("file", "line_no", "src", "dst"), table_dir, name)
        commits.commit(classified.where("reason IS NOT NULL").select("file", "line_no", "line", "reason"), quarantine_dir, name)

    run_to_end(lines.writeStream.foreachBatch(ingest), checkpoint_dir)
    parts = [commits.committed(spark, table_dir, n) for n in commits.committed_names(spark, table_dir)]
    if not parts:
        return spark.createDataFrame([], "file STRING, line_no BIGINT, src BIGINT, dst BIGINT")
    return spark.read.schema("file STRING, line_no BIGINT, src BIGINT, dst BIGINT").parquet(*parts)


__all__ = [
    "run_degree_histogram", "run_edge_dedup", "run_daily_arrivals", "run_out_degree_upsert",
    "run_nearest_centroid", "run_edge_ingest",
]
