"""Line readers and parsers, including malformed lines."""

import pytest

from tests.conftest import rows
from trellis.sources import lines as L


def lines_frame(spark, texts, dataset="edges", file="f.txt"):
    return spark.createDataFrame(
        [(file, i + 1, dataset, t) for i, t in enumerate(texts)], "file STRING, line_no BIGINT, dataset STRING, line STRING"
    )


EDGE_TEXTS = [
    "1,2",            # valid
    " 3 , 4 ",        # spaces trimmed
    "5,6\r",          # one trailing carriage return removed
    "7,8,",           # trailing comma dropped
    "9,10,11",        # extra field ignored
    "+12,-13",        # signs
    "",               # blank
    "  \t",           # blank
    "12,",            # too few fields after the trailing comma
    "14",             # too few fields
    "n/a,3",          # word
    "１２,5",          # full-width digits
    "0x1A,2",         # hex
    "1e3,2",          # exponent
    "99999999999999999999,1",  # out of 64-bit range
    "12;34",          # wrong separator
    "5,6\r\r",        # only one carriage return is removed
    "9223372036854775807,-9223372036854775808",  # range limits
]


def test_edge_lines_valid_and_rejects(spark):
    df = lines_frame(spark, EDGE_TEXTS)
    valid = rows(L.parse_edge_lines(df), "line_no", "src", "dst")
    assert valid == sorted(
        [(1, 1, 2), (2, 3, 4), (3, 5, 6), (4, 7, 8), (5, 9, 10), (6, 12, -13), (18, 9223372036854775807, -9223372036854775808)],
        key=repr,
    )
    reasons = dict(rows(L.reject_edge_lines(df), "line_no", "reason"))
    assert reasons == {
        7: "blank", 8: "blank", 9: "too_few_fields", 10: "too_few_fields", 11: "not_a_number", 12: "not_a_number",
        13: "not_a_number", 14: "not_a_number", 15: "out_of_range", 16: "too_few_fields", 17: "not_a_number",
    }
    assert len(valid) + len(reasons) == len(EDGE_TEXTS)


def test_lenient_edges_null_fields(spark):
    df = lines_frame(spark, ["1,2", "1,x", "", " 4 ,\t5\r", "7", "8,9,10"])
    assert rows(L.lenient_edges(df)) == sorted([(1, 2), (1, None), (None, None), (4, 5), (7, None), (8, 9)], key=repr)


def test_strict_edges_fail_on_bad_line(spark):
    with pytest.raises(Exception, match="invalid edge line"):
        L.strict_edges(lines_frame(spark, ["1,2", " 3,4"])).collect()
    assert rows(L.strict_edges(lines_frame(spark, ["1,2", "3,4,5"]))) == [(1, 2), (3, 4)]


def test_adjacency_lines(spark):
    texts = ["1,2,3", "2", "3,4,,", " 5 , 6 ", "6,x", "", ",,", "7,-8\r", "9,9,9"]
    df = lines_frame(spark, texts, "adjacency")
    got = {r["line_no"]: (r["id"], list(r["adjacent"])) for r in L.parse_adjacency_lines(df).collect()}
    assert got == {1: (1, [2, 3]), 2: (2, []), 3: (3, [4]), 4: (5, [6]), 8: (7, [-8]), 9: (9, [9, 9])}


def test_strict_adjacency(spark):
    with pytest.raises(Exception, match="invalid adjacency line"):
        L.strict_adjacency(lines_frame(spark, ["1,2", "3, 4"], "adjacency")).collect()
    got = L.strict_adjacency(lines_frame(spark, ["1,2,", "3"], "adjacency")).collect()
    assert sorted((r["id"], list(r["adjacent"])) for r in got) == [(1, [2]), (3, [])]


def test_matrix_and_point_lines(spark):
    m = lines_frame(spark, ["0,1,2.5", "1,2,-3e2", "1,2,1e400", "a,1,2", "3,4", " 5 , 6 , 7.25 ,x"], "matrix_m")
    assert rows(L.parse_matrix_lines(m), "line_no", "matrix", "i", "j", "v") == sorted(
        [(1, "M", 0, 1, 2.5), (2, "M", 1, 2, -300.0), (6, "M", 5, 6, 7.25)], key=repr
    )
    p = lines_frame(spark, ["1.5,2", "3,NaN", "4,inf", "-1.25e1,0.5\r", "7"], "points")
    assert rows(L.parse_point_lines(p), "line_no", "x", "y") == [(1, 1.5, 2.0), (4, -12.5, 0.5)]


def test_centroids_numbered_by_position(spark):
    df = lines_frame(spark, ["1,1", "bad", "2,2", "2,2"], "centroids")
    assert rows(L.parse_centroid_lines(df)) == [(0, 1.0, 1.0), (2, 2.0, 2.0), (3, 2.0, 2.0)]


def test_read_lines_numbers_each_file(spark, scratch):
    # Files written by the test: two small files, one with a carriage return kept in a line.
    spark.createDataFrame([("a\r",), ("b",), ("c",)], "value STRING").coalesce(1).write.text(f"{scratch}/in/x")
    spark.createDataFrame([("d",), ("e",)], "value STRING").coalesce(1).write.text(f"{scratch}/in/y")
    got = L.read_lines(spark, f"{scratch}/in/*").collect()
    by_file = {}
    for r in got:
        by_file.setdefault(r["file"].split("/in/")[1].split("/")[0], []).append((r["line_no"], r["line"]))
    assert sorted(by_file["x"]) == [(1, "a\r"), (2, "b"), (3, "c")]
    assert sorted(by_file["y"]) == [(1, "d"), (2, "e")]


def test_profile(spark):
    df = lines_frame(spark, ["1,2", "", "3,4,5", " "])
    r = L.profile_lines(df).collect()[0]
    assert (r["lines"], r["blank_lines"], r["max_chars"], r["min_fields"], r["max_fields"]) == (4, 2, 5, 1, 3)


def test_read_lines_across_many_splits(spark, scratch):
    # One file cut into many small splits: numbering must still follow the file.
    texts = [f"{i},{i * 7}" for i in range(1, 2001)]
    spark.createDataFrame([(t,) for t in texts], "value STRING").coalesce(1).write.text(f"{scratch}/big")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        frame = L.read_lines(spark, f"{scratch}/big")
        assert frame.rdd.getNumPartitions() > 5
        got = sorted((r["line_no"], r["line"]) for r in frame.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == [(i, t) for i, t in enumerate(texts, 1)]
