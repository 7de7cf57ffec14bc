"""No row of the input may be lost or mixed up with another run's, however the input is stored."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.conftest import rows
from trellis.operators import components
from trellis.operators.components import connected_components, with_links
from trellis.plans import parsing, partitions, streams
from trellis.sources import catalog
from trellis.streaming import jobs as J
from trellis.streaming.common import file_stream

EDGES = "src BIGINT, dst BIGINT, added_at TIMESTAMP"
LINES = "file STRING, line_no BIGINT, dataset STRING, line STRING"


def test_streams_read_tables_of_several_parts(spark, scratch):
    edges = spark.range(60).select((F.col("id") % 7).alias("src"), F.col("id").alias("dst"), F.timestamp_seconds("id").alias("added_at"))
    edges.repartition(5).write.parquet(f"{scratch}/parts/edges.parquet")
    got = rows(streams.streaming_degree_histogram(spark, f"{scratch}/parts"))
    assert got == [(8, 3), (9, 4)]
    assert streams.streaming_edge_dedup(spark, f"{scratch}/parts").count() == 60


def test_a_source_file_may_arrive_in_pieces(spark, scratch):
    def land(first, last):
        data = [("edges/a.txt", i, "edges", f"{i},{i + 1}" if i % 5 else "bad") for i in range(first, last)]
        spark.createDataFrame(data, LINES).coalesce(1).write.mode("append").parquet(f"{scratch}/in")

    def ingest():
        lines = file_stream(spark, f"{scratch}/in", spark.createDataFrame([], LINES).schema, files_per_batch=1).select("file", "line_no", "line")
        return J.run_edge_ingest(lines, f"{scratch}/edges", f"{scratch}/bad", f"{scratch}/checkpoint")

    land(1, 5), land(5, 11)
    assert sorted(r.line_no for r in ingest().collect()) == [1, 2, 3, 4, 6, 7, 8, 9]
    land(11, 13)
    assert sorted(r.line_no for r in ingest().collect()) == [1, 2, 3, 4, 6, 7, 8, 9, 11, 12]


def test_a_bad_line_fails_every_partition_job(spark, scratch):
    # The last line is damaged on purpose.
    spark.createDataFrame([("1,2",), ("2,3",), ("3,x",)], "value STRING").coalesce(1).write.text(f"{scratch}/g")
    for job in (
        lambda: partitions.run_bfs_partition(spark, f"{scratch}/g", f"{scratch}/s", f"{scratch}/o1", fmt="text"),
        lambda: partitions.run_label_partition(spark, f"{scratch}/g", f"{scratch}/o2", fmt="text"),
        lambda: partitions.run_edge_label_partition(spark, f"{scratch}/g", f"{scratch}/o3", fmt="text"),
    ):
        with pytest.raises(Exception, match="invalid adjacency line"):
            job()


def test_every_dataset_is_profiled(spark, scratch):
    spark.createDataFrame([("new/n.txt", 1, "new", "a,b")], LINES).write.parquet(f"{scratch}/source_lines.parquet")
    assert rows(parsing.source_line_profile(spark, scratch), "file", "lines") == [("new/n.txt", 1)]


def test_days_do_not_follow_the_session_time_zone(spark):
    late = spark.createDataFrame([(86_399_999_999,), (86_400_000_000,), (-1,)], "us BIGINT").select(F.timestamp_micros("us").alias("t"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("UTC", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", other)
            assert rows(late.select(J.utc_day("t").cast("string"))) == [("1969-12-31",), ("1970-01-01",), ("1970-01-02",)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_tables_keep_their_separator(spark):
    schema = T.StructType([T.StructField("src", T.LongType()), T.StructField("dst", T.LongType())])
    catalog.create_table(spark, "tabbed", schema, sep="\t")
    catalog.load_table(spark, "tabbed", spark.createDataFrame([(1, 2), (3, 4)], schema))
    catalog.overwrite_table(spark, "tabbed", lambda t: t.where("src > 1"))
    assert rows(catalog.scan_table(spark, "tabbed")) == [(3, 4)]
    spark.sql("DROP TABLE tabbed")


def test_components_of_chains_rings_and_stars(spark):
    rng = random.Random(11)
    names = rng.sample(range(10_000), 900)
    links = [(names[i], names[i + 1]) for i in range(299)] + [(names[300 + i], names[300 + (i + 1) % 300]) for i in range(300)] + [(names[600], names[k]) for k in range(601, 900)]
    frame = spark.createDataFrame([*links, (None, 5), (names[0], names[0])], "src BIGINT, dst BIGINT")
    low = [min(names[k : k + 300]) for k in (0, 300, 600)]
    assert {r.id: r.component for r in connected_components(frame).collect()} == {v: low[k // 300] for k, v in enumerate(names)}
    assert connected_components(frame.limit(0)).count() == 0


def test_stars_need_no_round_and_new_links_join_components(spark, monkeypatch):
    written = []
    store = components.checkpoint
    monkeypatch.setattr(components, "checkpoint", lambda df, name: written.append(name) or store(df, name))
    stars = [(k, c) for c in (10, 20, 30) for k in range(100 + c, 105 + c)]
    found = connected_components(spark.createDataFrame(stars, "a BIGINT, b BIGINT"), "a", "b")
    low = {v: c for k, c in stars for v in (k, c)}
    assert dict(found.collect()) == low
    assert len(written) == 1
    more = [(111, 132), (7, 121), (500, 501), (112, 113)]
    joined = low | {v: 10 for v, c in low.items() if c == 30} | {v: 7 for v, c in low.items() if c == 20} | {7: 7, 500: 500, 501: 500}
    assert dict(with_links(found, spark.createDataFrame(more, "a BIGINT, b BIGINT"), "a", "b").collect()) == joined
    assert dict(with_links(found, spark.createDataFrame([], "a BIGINT, b BIGINT"), "a", "b").collect()) == low
