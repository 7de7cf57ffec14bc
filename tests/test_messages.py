"""Message rules and degree assortativity on small graphs worked out by hand."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows
from trellis.operators.assortativity import degree_assortativity
from trellis.operators.messages import propagate

EDGE = "src BIGINT, dst BIGINT"
VALUE = "id BIGINT, value BIGINT"


def test_repeated_edges_send_repeatedly_and_silent_vertices_keep_their_value(spark):
    edges = spark.createDataFrame([(1, 2), (1, 2), (3, 2), (2, 4), (5, 1), (1, 99), (None, 1), (1, None)], EDGE)
    start = spark.createDataFrame([(1, 10), (2, 20), (3, 30), (4, 40), (5, None)], VALUE)
    rules = (lambda v: v + 1, F.sum, lambda old, new: old + new)
    assert rows(propagate(start, edges, 0, *rules)) == [(1, 10), (2, 20), (3, 30), (4, 40), (5, None)]
    # Vertex 2 hears 11, 11 and 31; vertex 4 hears the value that 2 had before the round.
    assert rows(propagate(start, edges, 1, *rules)) == [(1, 10), (2, 73), (3, 30), (4, 61), (5, None)]
    assert rows(propagate(start, edges, 2, *rules)) == [(1, 10), (2, 126), (3, 30), (4, 135), (5, None)]


def test_propagation_over_empty_tables(spark):
    edges, start = spark.createDataFrame([], EDGE), spark.createDataFrame([(1, 5)], VALUE)
    rules = (lambda v: v, F.max, F.greatest)
    assert rows(propagate(start, edges, 2, *rules)) == [(1, 5)]
    assert rows(propagate(start.limit(0), edges, 2, *rules)) == []


def test_assortativity_by_hand(spark):
    # Out-degrees at source and target: (2, 1), (2, 0), (1, 0).
    edges = [(1, 2), (1, 3), (2, 3), (None, 1), (4, None)]
    got = degree_assortativity(spark.createDataFrame(edges, EDGE)).first()
    assert got.edges == 3
    assert got.assortativity == pytest.approx(0.5)
    twice = degree_assortativity(spark.createDataFrame(edges * 2, EDGE)).first()
    assert twice.edges == 6
    assert twice.assortativity == pytest.approx(0.5)


@pytest.mark.parametrize("edges,n", [([], 0), ([(None, 1)], 0), ([(1, 2), (2, 3), (3, 1)], 3), ([(1, 2), (1, 3)], 2)])
def test_assortativity_is_null_without_variation(spark, edges, n):
    assert tuple(degree_assortativity(spark.createDataFrame(edges, EDGE)).first()) == (n, None)
