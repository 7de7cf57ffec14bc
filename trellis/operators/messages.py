"""Vertex values spread along edges by rules that the caller gives."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trellis.operators.skew import SaltedEdges, salt_edges
from trellis.sources.stages import checkpoint


def propagate(
    start: DataFrame,
    edges: DataFrame | SaltedEdges,
    rounds: int,
    send: Callable[[Column], Column],
    merge: Callable[[Column], Column],
    update: Callable[[Column, Column], Column],
) -> DataFrame:
    """(id, value) after ``rounds`` rounds of messages along ``edges`` (src, dst).

    ``start`` holds each vertex once, with its first value.  In every round
    ``send(value)`` goes along each edge whose source has a value, the
    aggregate ``merge(message)`` makes one message of all that reach a vertex,
    and ``update(value, message)`` gives its new value.  Vertices without a
    message keep theirs; a null message counts as none.  Repeated edges send
    repeatedly, and edges to vertices missing from ``start`` change nothing.

    Messages are merged within each task before they are shuffled, hub sources
    are split, and every round is stored, so the lineage stays one round deep.
    """
    owned = not isinstance(edges, SaltedEdges)
    salted = salt_edges(edges) if owned else edges
    value, message = F.col("value"), F.col("message")
    try:
        state = checkpoint(start.select("id", "value"), "propagated")
        for _ in range(rounds):
            sent = salted.join(state.where("value is not null").select("id", send(value).alias("message")))
            merged = sent.groupBy(F.col("dst").alias("id")).agg(merge(message).alias("message"))
            changed = F.when(message.isNull(), value).otherwise(update(value, message))
            state = checkpoint(state.join(merged, "id", "left").select("id", changed.alias("value")), "propagated")
        return state
    finally:
        if owned:
            salted.release()
