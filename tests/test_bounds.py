"""Queries without an exact statement, checked against brute force or their stated bounds."""

import duckdb
import pytest

from tests.compare import same_rows
from trellis.plans import  partitions

TABLES = ["edges", "adjacency", "points", "centroids"]


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/sf0.01/{t}.parquet'")
    return con


def test_convergence_equals_many_unrolled_rounds(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW adjacency AS SELECT * FROM '{folder}/adjacency.parquet'")
    rounds = 60
    bfs_sql = partitions._unrolled_bfs_sql(
        partitions._ADJ_EDGES, partitions._DECLARED,
        f"SELECT id FROM ({partitions.SEEDS_FIRST_LINES_SQL}) WHERE id <> 0", rounds, None,
    ) + "SELECT label, count(*) AS size FROM lab GROUP BY label"
    assert same_rows(partitions.bfs_to_convergence(spark, folder).collect(), con.execute(bfs_sql).fetchall())[0]
    lp_sql = partitions._unrolled_bfs_sql(
        partitions._ADJ_EDGES, partitions._EDGE_ENDS,
        f"SELECT DISTINCT id FROM ({partitions.SEEDS_PER_FILE_SQL}) WHERE id IN ({partitions._EDGE_ENDS})", rounds, None,
    ) + "SELECT coalesce(lab.label, -1) AS label, count(*) AS size FROM v LEFT JOIN lab ON v.id = lab.id GROUP BY 1"
    assert same_rows(partitions.label_propagation_converged(spark, folder).collect(), con.execute(lp_sql).fetchall())[0]
