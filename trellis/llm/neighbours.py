"""Approximate nearest neighbours by a forest of hash prefixes.

Each tree gives a vector one bit for each of its random planes and keeps all
vectors sorted by these bits.  A query finds the range with its longest common
prefix by binary search.  All trees then step up together, one bit at a time,
so the ranges widen until they hold enough candidates, whose true distances
decide.

The rows are dealt by a hash of their id over shards of a fixed size, each
with a forest of its own; a query visits every shard and the best of all
shards remain.  However alike the vectors are, no shard is larger than others.
A task receives the queries once and takes its shards one after another, so
each query travels once per task, not once per shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trellis.sources.stages import checkpoint

TREES, PLANES = 64, 16
#: Rows of a shard, queries handled together, and candidates that a query looks at in a shard, at least.
SHARD, QUERIES, CANDIDATES = 4096, 1024, 2048
#: Queries that a task holds at once.
HELD = 100_000


class PrefixForest:
    """Sorted hash strings of distinct vectors, one array per tree."""

    def __init__(self, vectors: np.ndarray, seed: int = 0) -> None:
        self.vectors = vectors
        self.planes = np.random.default_rng(seed).standard_normal((vectors.shape[1], TREES * PLANES))
        codes = self._codes(vectors)
        self.order = np.ascontiguousarray(np.argsort(codes, axis=0, kind="stable").T)
        self.sorted = np.take_along_axis(codes.T, self.order, axis=1)

    def _codes(self, vectors: np.ndarray) -> np.ndarray:
        bits = (vectors @ self.planes > 0).reshape(len(vectors), TREES, PLANES)
        return bits @ (1 << np.arange(PLANES - 1, -1, -1))

    def candidates(self, queries: np.ndarray, least: int) -> Iterator[np.ndarray]:
        """For each query the rows that share its longest prefixes, at least ``least`` or all."""
        codes = self._codes(queries)
        low, high = (np.empty((PLANES + 1, len(queries), TREES), np.int64) for _ in range(2))
        for up in range(PLANES + 1):
            start = codes >> up << up
            for tree in range(TREES):
                low[up, :, tree] = np.searchsorted(self.sorted[tree], start[:, tree])
                high[up, :, tree] = np.searchsorted(self.sorted[tree], start[:, tree] + (1 << up))
        enough = (high - low).sum(axis=2) >= least
        enough[PLANES] = True
        for q, first in enumerate(enough.argmax(axis=0).tolist()):
            for up in range(first, PLANES + 1):
                found = np.zeros(len(self.vectors), bool)
                for rows, start, end in zip(self.order, low[up, q].tolist(), high[up, q].tolist(), strict=True):
                    found[rows[start:end]] = True
                if up == PLANES or np.count_nonzero(found) >= least:
                    yield np.flatnonzero(found)
                    break


def search(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, within: np.ndarray | None = None
) -> list[tuple[int, int, float]]:
    """(query id, id, distance) of the ``k`` nearest rows found for each query, without the query's own row.

    ``within`` may give each query a distance beyond which no row is wanted.
    """
    order = np.argsort(ids, kind="stable")
    distinct, owner = np.unique(vectors[order], axis=0, return_inverse=True)
    by_owner = np.argsort(owner.ravel(), kind="stable")
    ends = np.cumsum(np.bincount(owner.ravel(), minlength=len(distinct)))
    within = np.full(len(queries), np.inf) if within is None else within
    forest, squares = PrefixForest(distinct), (distinct**2).sum(axis=1)
    candidates = (near for start in range(0, len(queries), QUERIES) for near in forest.candidates(queries[start : start + QUERIES], CANDIDATES))
    out = []
    for query_id, query, limit, near in zip(query_ids, queries, within, candidates, strict=True):
        if limit < np.inf:
            # A product of all candidates at once is quicker than their differences; the slack covers its rounding.
            size = squares[near] + query @ query
            near = near[~(size - 2 * (np.take(distinct, near, axis=0) @ query) > limit**2 + 1e-9 * size)]
        distance = np.sqrt(((distinct[near] - query) ** 2).sum(axis=1))
        if len(near) > k + 1:
            limit = min(limit, np.partition(distance, k)[k])
        close = distance <= limit
        found = []
        for row, far in zip(near[close], distance[close], strict=True):
            # Of equal vectors the k + 1 smallest ids suffice: at most one is the query itself.
            same = by_owner[ends[row - 1] if row else 0 : ends[row]][: k + 1]
            found += [(float(far), int(i)) for i in ids[order[same]] if i != query_id]
        out += [(int(query_id), i, far) for far, i in sorted(found)[:k]]
    return out


class Nearest:
    """The ``k`` nearest rows found so far for each of some queries, while the rows pass by."""

    def __init__(self, k: int) -> None:
        self.k, self.asked, self.waiting, self.rows = k, [], [], 0
        self.best: dict[int, list[tuple[float, int]]] = {}

    def ask(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.asked.append((ids, vectors))

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Take more rows; every full shard is searched and forgotten."""
        while self.asked and len(ids):
            room = SHARD - self.rows
            self.waiting.append((ids[:room], vectors[:room]))
            self.rows += len(ids[:room])
            ids, vectors = ids[room:], vectors[room:]
            if self.rows == SHARD:
                self._search()

    def _search(self) -> None:
        self.asked = [tuple(map(np.concatenate, zip(*self.asked, strict=True)))]
        query_ids, queries = self.asked[0]
        full = (self.best.get(q, ()) for q in query_ids.tolist())
        within = np.array([b[-1][0] if len(b) == self.k else np.inf for b in full])
        ids, vectors = map(np.concatenate, zip(*self.waiting, strict=True))
        self.waiting, self.rows = [], 0
        for query_id, found in groupby(search(ids, vectors, query_ids, queries, self.k, within), key=itemgetter(0)):
            self.best[query_id] = sorted(self.best.get(query_id, []) + [(far, i) for _, i, far in found])[: self.k]

    def result(self) -> pa.RecordBatch:
        if self.rows:
            self._search()
        found = [(q, i, far) for q, best in self.best.items() for far, i in best]
        columns = zip(*found, strict=True) if found else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)], ["query_id", "vec_id", "score"])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` found for each row of ``queries`` (both vec_id, embedding).

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance
    in double precision, nearest first and ties to the smaller vec_id; a
    query's own row is left out.  Other columns are ignored.  Vectors that are
    null, zero, or hold null or non-finite numbers take no part, and a vector
    is compared with those of its length only.  With fewer than ``k``
    candidates all are returned, without any the result is empty.  Rows
    repeated under one vec_id count once.
    """

    def usable(df: DataFrame) -> DataFrame:
        values = F.col("embedding")
        sound = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
        return df.select(F.col("vec_id").alias("id"), values.cast("array<double>").alias("v")).where(F.col("id").isNotNull() & sound).dropDuplicates(["id"])

    rows, asked = checkpoint(usable(vectors), "vectors"), checkpoint(usable(queries), "queries")
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts, blocks = min(rows.count() // SHARD + 1, tasks), asked.count() // HELD + 1
    place = F.xxhash64("id")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    # Every part of the rows meets every block of queries; the queries come first.
    held = rows.select(every(blocks).alias("block"), F.pmod(place, F.lit(parts)).cast("int").alias("part"), F.lit(1).alias("is_row"), "id", "v")
    sent = asked.select(F.pmod(place, F.lit(blocks)).cast("int").alias("block"), every(parts).alias("part"), F.lit(0).alias("is_row"), "id", "v")
    both = held.unionByName(sent).withColumn("meeting", F.col("block") * parts + F.col("part")).withColumn("n", F.size("v"))
    visits = both.repartitionById(blocks * parts, F.col("meeting")).sortWithinPartitions("meeting", "n", "is_row", place)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest, current = Nearest(k), None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in ("meeting", "n", "is_row")], axis=1)
            starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1))[: len(keys)])
            for start, end in zip(starts, [*starts[1:], len(keys)], strict=True):
                meeting, n, is_row = keys[start].tolist()
                if current != (meeting, n):
                    yield nearest.result()
                    nearest, current = Nearest(k), (meeting, n)
                ids = batch.column("id").slice(start, end - start).to_numpy()
                values = batch.column("v").slice(start, end - start).flatten().to_numpy().reshape(-1, n)
                (nearest.add if is_row else nearest.ask)(ids, values)
        yield nearest.result()

    found = visits.select("meeting", "n", "is_row", "id", "v").mapInArrow(run, "query_id long, vec_id long, score double")
    best = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
