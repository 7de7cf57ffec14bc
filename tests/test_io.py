"""Sources and sinks: delimited files, stages, catalog tables and streaming restarts."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows
from trellis.plans import catalog as CP
from trellis.sources import catalog as C
from trellis.sources import commits
from trellis.sources import lines as L
from trellis.sources.tables import EDGES
from trellis.streaming import jobs as J
from trellis.streaming.common import append_changes, file_stream, latest, read_keyed


def write_text(spark, path, lines):
    spark.createDataFrame([(t,) for t in lines], "value STRING").coalesce(1).write.text(path)


def test_catalog_histogram_job(spark):
    lines = spark.createDataFrame([(t,) for t in ["1,2", "1,x", "2,", "", "x,3"]], "line STRING")
    hist = CP.run_degree_histogram_catalog(spark, lines, "test_edge_hist")
    assert rows(hist) == [(0, 1), (1, 1)]
    # Running the whole job again leaves the same table.
    assert rows(CP.run_degree_histogram_catalog(spark, lines, "test_edge_hist")) == [(0, 1), (1, 1)]


def test_catalog_overwrite_reads_itself(spark):
    C.create_table(spark, "test_swap", CP.TWO_BIGINTS)
    C.load_table(spark, "test_swap", spark.createDataFrame([(1, 2), (1, 3)], "a BIGINT, b BIGINT"))
    C.load_table(spark, "test_swap", spark.createDataFrame([(1, 2), (1, 3)], "a BIGINT, b BIGINT"))
    assert rows(C.scan_table(spark, "test_swap")) == [(1, 2), (1, 3)]
    after = C.overwrite_table(spark, "test_swap", CP.degrees_of)
    assert rows(after) == [(1, 2)]


def edge_batch(spark, folder, name, data):
    spark.createDataFrame(data, "src BIGINT, dst BIGINT, t INT").selectExpr(
        "src", "dst", "timestamp_seconds(t) AS added_at"
    ).coalesce(1).write.parquet(f"{folder}/{name}")


def test_streams_restart_without_loss_or_repeats(spark, scratch):
    land = f"{scratch}/landing"
    edge_batch(spark, land, "a", [(1, 2, 0), (1, 2, 0), (2, None, 86400 * 3)])
    def stream():
        return file_stream(spark, land + "/*", EDGES, files_per_batch=1)

    hist = J.run_degree_histogram(stream(), f"{scratch}/deg", f"{scratch}/ck1")
    dedup = J.run_edge_dedup(stream(), f"{scratch}/dd", f"{scratch}/ck2")
    upsert = J.run_out_degree_upsert(stream(), f"{scratch}/up", f"{scratch}/ck3")
    daily = J.run_daily_arrivals(stream(), f"{scratch}/day", f"{scratch}/ck4")
    assert rows(hist) == [(0, 1), (2, 1)]
    # More input lands, including a late row and a re-delivered copy; the queries restart.
    edge_batch(spark, land, "b", [(2, 3, 0), (1, 2, 0), (None, 5, 86400)])
    hist = J.run_degree_histogram(stream(), f"{scratch}/deg", f"{scratch}/ck1")
    dedup = J.run_edge_dedup(stream(), f"{scratch}/dd", f"{scratch}/ck2")
    upsert = J.run_out_degree_upsert(stream(), f"{scratch}/up", f"{scratch}/ck3")
    daily = J.run_daily_arrivals(stream(), f"{scratch}/day", f"{scratch}/ck4")
    assert rows(hist) == [(1, 2), (3, 1)]
    assert dedup.count() == 4
    assert rows(upsert, "id", "rows", "degree") == [(1, 3, 3), (2, 2, 1)]
    assert rows(daily.select(F.col("day").cast("string"), "rows", "edges")) == [("1970-01-01", 4, 4), ("1970-01-02", 1, 0), ("1970-01-04", 1, 0)]


def test_partition_jobs_over_text(spark, scratch):
    from trellis.plans import partitions

    write_text(spark, f"{scratch}/g", ["1,3,4", "2,3", "3,4,5", "4,1", "5,9", "6,1", "7", "8"])
    sizes = partitions.run_label_partition_strict(spark, f"{scratch}/g", f"{scratch}/lp")
    # One file: its first five lines seed 1..5; 6, 7 and 8 stay unreached.
    assert rows(sizes) == [(-1, 3), (1, 1), (2, 1), (3, 1), (4, 1), (5, 1)]
    bfs = partitions.run_bfs_partition(spark, f"{scratch}/g", f"{scratch}/stage", f"{scratch}/bfs", rounds=8, seeds=2, fmt="text")
    assert rows(bfs) == [(1, 2), (2, 4)]
    text = [r["value"] for r in spark.read.text(f"{scratch}/bfs").collect()]
    assert text == ["1\t2", "2\t4"]
    write_text(spark, f"{scratch}/bad", ["1,2", "2,x"])
    with pytest.raises(Exception, match="invalid adjacency line"):
        partitions.run_label_partition_strict(spark, f"{scratch}/bad", f"{scratch}/lp2")


def test_keyed_tables_append_only_changed_keys(spark, scratch):
    table = ("k BIGINT, v STRING, n BIGINT", ["k"], {"v": latest("v"), "n": "sum(n)"})
    apply = append_changes(scratch, *table, fold_every=3)
    batches = [[(k, "a", 1) for k in range(1000)], [(7, "b", 1), (None, "c", 1)], [(7, None, 1)], [(8, "d", 1)]]
    for number, changed in enumerate(batches):
        batch = spark.createDataFrame(changed, table[0])
        apply(batch, number)
        apply(batch, number)  # Replayed after a restart.
    written = {n: spark.read.parquet(commits.committed(spark, scratch, n)).count() for n in commits.committed_names(spark, scratch)}
    assert written == {"changes-0": 1000, "changes-1": 2, "changes-2": 1, "full-2": 1001, "changes-3": 1}
    got = {r.k: (r.v, r.n) for r in read_keyed(spark, scratch, *table).collect()}
    assert len(got) == 1001
    assert (got[6], got[7], got[8], got[None]) == (("a", 1), (None, 3), ("d", 2), ("c", 1))


def test_places_of_text_lines_sort_like_line_numbers(spark, scratch):
    write_text(spark, f"{scratch}/in", [str(n) for n in range(5000)])
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        lines = L.read_lines(spark, f"{scratch}/in")
        assert lines.rdd.getNumPartitions() > 5
        ordered = lines.orderBy("file", "line_no").collect()
        assert [r.line for r in ordered] == [str(n) for n in range(5000)]
        assert L.line_number(lines, ordered[3456].file, ordered[3456].line_no) == 3457
        plan = lines._jdf.queryExecution().executedPlan().toString()
        assert "Join" not in plan and plan.count("FileScan") == 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_graph_text_is_parsed_once(spark, scratch):
    from trellis.plans import partitions

    # Lines made up for the test.
    spark.createDataFrame([("1,2,3",), ("2,3",), ("4",)], "value STRING").coalesce(1).write.text(f"{scratch}/g")
    graph = partitions.read_graph(spark, f"{scratch}/g", "text")
    assert rows(graph.select("id", "adjacent")) == [(1, [2, 3]), (2, [3]), (4, [])]
    assert not [f for f in graph.inputFiles() if "/g/" in f]
