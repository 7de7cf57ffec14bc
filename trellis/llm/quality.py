"""Quality verdicts from rule statistics and an isolation forest.

Fixed rules reject texts that are too short or repeat themselves.  An
isolation forest then finds documents whose rule statistics are unusual: a
tree splits random statistics at random values, and the fewer splits a
document needs to stand alone, the more unusual it is.  All rows with a known
quality weigh the trees and set the score from which a document is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trellis.llm import words
from trellis.sources.stages import checkpoint

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Trees, the rows that the masses of a tree are scaled to, and splits on a path.
TREES, TREE_ROWS, DEPTH = 100, 256, 8
#: Decimals of a score, so that any number of rows has few different ones.
DECIMALS = 4


def rule_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """The counts named in ``COUNTS`` for one UTF-8 text."""
    hashes = words.word_hashes(text)
    codes = np.frombuffer(text, np.uint8)
    characters = int(np.count_nonzero((codes & 0xC0) != 0x80))
    spaces = int(np.count_nonzero((codes == 32) | ((codes >= 9) & (codes <= 13))))
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeated = 0
    runs = words.windows(hashes, WINDOW)
    ordered = np.sort(runs)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if len(twice):
        seen = np.concatenate(([0], np.cumsum(np.isin(runs, twice))))
        at = np.arange(len(hashes))
        repeated = int(np.count_nonzero(seen[np.minimum(at + 1, len(runs))] > seen[np.maximum(at - WINDOW + 1, 0)]))
    return len(hashes), characters - spaces, sum(text.count(s) for s in SYMBOLS), len(lines) - len(set(lines)), repeated


def rule_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the rule counts of every text; a null text counts as an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.array([rule_counts(t.as_py() or b"") for t in batch.column(1)], np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, np.ascontiguousarray(counts.T))], ["doc_id", *COUNTS])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS))


def features(counts: np.ndarray) -> np.ndarray:
    """Shares from rows of ``COUNTS``.  The length is left out: a long text is rare, but no worse for it."""
    n, chars, symbols, lines, repeats = np.maximum(counts, 0).astype(float).T
    some = np.maximum(n, 1)
    return np.stack([chars / some, symbols / np.maximum(chars, 1), lines / some, repeats / some], axis=1)


class IsolationForest:
    """Random splits of the room that rows cover; :meth:`score` is near 1 for rows that few splits set apart.

    The splits depend on the room alone, which ``around`` may widen beyond
    ``rows``: its empty parts are set apart soonest.  How many rows lie in each
    node, their masses, can be counted in parts and added up.
    """

    def __init__(self, rows: np.ndarray, around: np.ndarray | None = None, seed: int = 0) -> None:
        around = rows if around is None else around
        rng = np.random.default_rng(seed)
        self.column, self.split = np.zeros((TREES, 2**DEPTH), np.int64), np.full((TREES, 2**DEPTH), np.inf)
        for tree in range(TREES):
            room = {1: (around.min(axis=0), around.max(axis=0))}
            for node in range(1, 2**DEPTH):
                low, high = room.pop(node)
                wide = np.flatnonzero(high > low)
                if len(wide):
                    c = rng.choice(wide)
                    at = self.split[tree, node] = rng.uniform(low[c], high[c])
                    self.column[tree, node], here = c, np.arange(len(low)) == c
                    room[2 * node], room[2 * node + 1] = (low, np.where(here, at, high)), (np.where(here, at, low), high)
                else:
                    room[2 * node] = room[2 * node + 1] = (low, high)
        self.weigh(self.masses(rows))

    def _paths(self, rows: np.ndarray, tree: int) -> Iterator[np.ndarray]:
        """The node of every row at each level, from the root down."""
        node, at = np.ones(len(rows), np.int64), np.arange(len(rows))
        yield node
        for _ in range(DEPTH):
            node = 2 * node + (rows[at, self.column[tree, node]] > self.split[tree, node])
            yield node

    def masses(self, rows: np.ndarray) -> np.ndarray:
        """How many of ``rows`` lie in each node of each tree."""
        return np.array([sum(np.bincount(node, minlength=2 ** (DEPTH + 1)) for node in self._paths(rows, tree)) for tree in range(TREES)])

    def weigh(self, masses: np.ndarray) -> None:
        """Set how deep each leaf lies: a path ends where fewer than two of ``TREE_ROWS`` rows would be left."""
        total = max(int(masses[0, 1]), 1)
        held = min(total, TREE_ROWS)
        left = masses * (held / total)
        self.norm = self._mean_depth(np.array([held]))[0]
        depth = np.zeros(masses.shape)
        ended = np.zeros(masses.shape, bool)
        for level in range(DEPTH + 1):
            nodes = np.arange(2**level, 2 ** (level + 1))
            above = ended[:, nodes // 2]
            depth[:, nodes] = np.where(above, depth[:, nodes // 2], level + self._mean_depth(left[:, nodes]))
            ended[:, nodes] = above | (left[:, nodes] < 2)
        self.depth = depth

    @staticmethod
    def _mean_depth(n: np.ndarray) -> np.ndarray:
        """Mean number of splits that set one of ``n`` random rows apart."""
        n = np.maximum(n, 1).astype(float)
        return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / n, n - 1)

    def score(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        for tree in range(TREES):
            *_, leaf = self._paths(rows, tree)
            total += self.depth[tree, leaf]
        return np.round(2.0 ** (-total / TREES / max(self.norm, 1e-9)), DECIMALS)


def threshold(scores: np.ndarray, good: np.ndarray, cost: float, counts: np.ndarray | None = None) -> float:
    """The score above which most more bad than good rows lie, a good one weighing ``cost`` times; infinite if none pays.

    An entry stands for as many equal rows as ``counts`` says, else for one.
    """
    if not good.any() or good.all():
        return float("inf")
    counts = np.ones(len(scores)) if counts is None else counts
    order = np.argsort(-scores, kind="stable")
    gain = np.cumsum((counts * np.where(good, -cost / counts[good].sum(), 1 / counts[~good].sum()))[order])
    ends = np.append(scores[order][1:] != scores[order][:-1], True)
    gain = np.where(ends, gain, -np.inf)
    best = int(gain.argmax())
    return float(scores[order][best]) if gain[best] > 0 else float("inf")


def fit(known: DataFrame, cost: float) -> tuple[IsolationForest | None, float]:
    """The forest and the rejecting score from all rows of ``known`` (the rule counts and quality).

    Grown in the room of all rows and weighed by the good ones, the forest finds
    what good ones do not look like.  Only its masses and the numbers of rows
    for each score leave the tasks.
    """

    def shares(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return features(np.stack([batch.column(c).to_numpy() for c in COUNTS], axis=1)), batch.column("quality").to_numpy() == 1

    def rooms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows, good = shares(batch)
                ends = np.stack([rows.min(axis=0), rows.max(axis=0)])
                yield pa.RecordBatch.from_arrays([*map(pa.array, np.ascontiguousarray(ends.T)), pa.array([int(good.sum())] * 2)], [*"abcd", "good"])

    known = known.select(*COUNTS, "quality")
    ends = known.mapInArrow(rooms, "a double, b double, c double, d double, good long")
    room = ends.agg(*(f(c) for f in (F.min, F.max) for c in "abcd"), F.sum("good")).first()
    if not room[8]:
        return None, float("inf")
    forest = IsolationForest(np.empty((0, 4)), np.array(room[:8]).reshape(2, 4))

    def masses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(forest.depth.size, np.int64)
        for batch in batches:
            rows, good = shares(batch)
            total += forest.masses(rows[good]).ravel()
        node = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(total[node])], ["node", "n"])

    held = known.mapInArrow(masses, "node long, n long").groupBy("node").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(forest.depth.size)
    total[held["node"].to_numpy(np.int64)] = held["n"]
    forest.weigh(total.reshape(forest.depth.shape))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, good = shares(batch)
            yield pa.RecordBatch.from_arrays([pa.array(forest.score(rows)), pa.array(good)], ["score", "good"])

    found = known.mapInArrow(scores, "score double, good boolean").groupBy("score", "good").count().toPandas()
    return forest, threshold(found["score"].to_numpy(), found["good"].to_numpy(bool), cost, found["count"].to_numpy(float))


def judge_quality(docs: DataFrame, labels: DataFrame, cost: float = 100.0) -> DataFrame:
    """Judge every document by fixed rules and by how unusual its rule statistics are.

    ``docs`` needs doc_id and text, ``labels`` doc_id and quality (1 good, 0
    bad; nulls are ignored); other columns are ignored.  Returns doc_id, the
    counts (n_words; word_chars; n_symbols; n_dup_lines, lines equal to an
    earlier one; n_repeat_words, words in 8-word windows found twice or more),
    base_failed (fewer than 20 words, or over 30% repeated), anomaly (0 to 1)
    and kept.  Null and empty texts fail the rules, repeated rows are judged
    alike, and an empty table gives an empty result.  Without labels of both
    kinds only the fixed rules reject.  Rejecting a good document counts
    ``cost`` times as much as keeping a bad one.
    """
    failed = (F.col("n_words") < 20) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 30)
    stats = checkpoint(rule_statistics(docs).withColumn("base_failed", failed), "quality")
    known = labels.select("doc_id", "quality").where("quality is not null")
    judged = checkpoint(stats.where("not base_failed").join(known, "doc_id"), "quality-known")
    forest, limit = fit(judged, cost)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.stack([batch.column(c).to_numpy() for c in COUNTS], axis=1)
            anomaly = forest.score(features(counts)) if forest else np.zeros(len(counts))
            kept = ~batch.column("base_failed").to_numpy(zero_copy_only=False) & (anomaly < limit)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(anomaly), pa.array(kept)], [*batch.schema.names, "anomaly", "kept"])

    return stats.mapInArrow(run, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in stats.schema) + ", anomaly double, kept boolean")
