"""Ranked lexical search by reading impact-sorted postings (no random access, NRA).

Documents are handled in blocks.  For each query term a block has a list of its
documents with their impacts, the share of a score that the term brings,
highest first.  A search reads all lists of its terms in step.  What was read of
a document is a lower bound of its score; adding the impact last read from each
list in which it has not been seen gives an upper bound.  Documents that can't
reach the best ones any more are dropped, and reading goes on until the best are
certain and their scores complete.  The best of all blocks are then ranked.

Blocks need no shuffle, and a term that stands in every document only makes the
lists of each block as long as the block.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trellis.llm.batches import slices, stored

#: Queries that are searched for together, documents of a block, and postings first read from each list.
QUERIES, BLOCK, FIRST_READ = 5_000, 10_000, 128
# Letters and digits stay, A-Z as a-z; other ASCII characters separate terms, and all beyond ASCII belong to them.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order: runs of letters, digits and non-ASCII characters."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


def best_of_lists(lists: list[tuple[np.ndarray, np.ndarray]], n: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The documents (numbers below ``n``) with the ``k`` highest sums of impacts above 0, ties with the last included, and their sums.

    Each list holds documents and their impacts, highest first.
    """
    lower, seen = np.zeros(n, np.int64), np.zeros((n, len(lists)), bool)
    last = np.array([impacts[0] if len(impacts) else 0 for _, impacts in lists], np.int64)
    alive, start, size = np.arange(n), 0, FIRST_READ
    while True:
        for t, (docs, impacts) in enumerate(lists):
            read = docs[start : start + size]
            lower[read] += impacts[start : start + size]
            seen[read, t] = True
            last[t] = impacts[start + size] if start + size < len(impacts) else 0
        start, size = start + size, size * 4
        open_terms = np.flatnonzero(last)
        upper = lower[alive] + (~seen[np.ix_(alive, open_terms)]) @ last[open_terms]
        floor = max(1, int(np.partition(lower[alive], -k)[-k])) if len(alive) > k else 1
        alive, upper = alive[upper >= floor], upper[upper >= floor]
        if not len(open_terms) or (len(alive) <= k and (lower[alive] == upper).all()):
            return alive, lower[alive]


class Scorer:
    """Impacts of the terms of some queries, from statistics of the whole corpus."""

    def __init__(self, queries: dict[int, Counter], numbers: dict[bytes, int], docs: int, words: int, holders: dict[int, int]) -> None:
        self.queries = {q: [(numbers[t], times) for t, times in own.items() if numbers[t] in holders] for q, own in queries.items()}
        self.docs, self.words = docs, words
        self.weights = np.zeros(len(numbers), np.int64)
        for number, n in holders.items():
            self.weights[number] = math.floor(1000 * math.log((2 * docs + 2) / (2 * n + 1)))

    def search(self, sizes: np.ndarray, owner: np.ndarray, term: np.ndarray, times: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query its best documents of a block and their scores.

        ``sizes`` holds the number of terms of each document; the others hold
        document, term number and occurrences of each posting.
        """
        length = 100 - 75 + (75 * sizes * self.docs) // max(self.words, 1)
        impact = self.weights[term] * ((1_000_000_000 * times) // (1000 * times + 8 * length[owner]))
        order = np.lexsort((-impact, term))
        owner, term, impact = owner[order], term[order], impact[order]
        ends = np.searchsorted(term, np.arange(len(self.weights) + 1))
        for query, own in self.queries.items():
            lists = [(owner[ends[t] : ends[t + 1]], impact[ends[t] : ends[t + 1]] * n) for t, n in own if ends[t] < ends[t + 1]]
            if lists:
                yield query, *best_of_lists(lists, len(sizes), k)


def _search(docs: DataFrame, queries: dict[int, Counter], k: int) -> DataFrame:
    """(item_id, doc_id, score) of the best documents of every block."""
    numbers = {t: i for i, t in enumerate(sorted(set().union(*queries.values())))}
    context = docs.sparkSession.sparkContext
    sent = context.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for batch in slices(batches):
            sizes, found, times = [], [], []
            for text in batch.column("text").to_pylist():
                own = terms(text)
                held = Counter(own)
                hits = sorted((known[t], held[t]) for t in held.keys() & known.keys())
                sizes.append(len(own)), found.append([t for t, _ in hits]), times.append([n for _, n in hits])
            columns = [pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "size", "terms", "times"])

    counted = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, size long, terms array<int>, times array<long>")
    postings = stored(counted.where("size > 0"), "search-postings")
    total = postings.agg(F.count("*").alias("docs"), F.sum("size").alias("words")).first()
    # There are no more of these than terms in the queries.
    holders = {r.term: r["count"] for r in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    scorer = context.broadcast(Scorer(queries, numbers, total.docs, total.words or 0, holders))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lists = batch.column("doc_id").to_numpy(zero_copy_only=False), batch.column("terms")
            owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            found = scorer.value.search(batch.column("size").to_numpy(), owner, lists.flatten().to_numpy(), batch.column("times").flatten().to_numpy(), k)
            for query, best, scores in found:
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(best), query)), pa.array(ids[best]), pa.array(scores)], ["item_id", "doc_id", "score"])

    return stored(postings.mapInArrow(search, "item_id long, doc_id long, score long"), "search-best", BLOCK)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that fit each item best: item_id, rank (from 1), doc_id and score, a whole number above 0.

    ``docs`` needs doc_id and text, ``items`` item_id and text; other columns
    are ignored.  Rare terms weigh more, further occurrences of a term in a
    document less and less, and long documents are held back.  A term repeated
    in an item counts repeatedly.  Equal scores go by doc_id.  Null and empty
    texts have no terms and are never found; an item without terms or without a
    match has no rows; repeated rows of ``items`` count once, those of ``docs``
    as documents of their own; an empty table gives an empty result.

    Items are searched for in groups of at most ``QUERIES``, whose terms are
    sent to the tasks.
    """
    wanted = stored(items.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null").distinct(), "search-items")
    groups = wanted.count() // QUERIES + 1
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for group in range(groups):
        queries: dict[int, Counter] = {}
        for row in wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).collect():
            queries.setdefault(row.item_id, Counter()).update(terms(row.text))
        if any(queries.values()):
            found = found.unionByName(_search(docs, queries, k))
    best = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", best).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
