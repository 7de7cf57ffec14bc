"""Toxicity scores from a subsequence string kernel and a linear support vector machine.

Two strings are alike when they share subsequences of four characters; a
subsequence counts less the wider it is spread.  An insult therefore still
resembles itself with characters put in between, and so do words formed from
one stem.  The machine is trained on strings of labelled documents, described
by their kernel values with a set of landmark strings (Nyström's method).  A
document's score comes from the decision values of its most toxic strings.

The decision value is linear in the subsequences of a string, so the trained
model is one table of weights, and scoring a string takes a look-up for each
of its subsequences.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trellis.llm.batches import slices, stored
from trellis.llm.samples import rows_of_least_hash
from trellis.sources.stages import checkpoint

#: Widest stretch of a subsequence, how much each character in between counts, and bits of its number.
SPAN, DECAY, BITS = 6, 0.6, 20
#: Longer strings are cut into overlapping pieces of this many characters.
PIECE = 32
#: Bounds on what the model is fitted on: labelled documents of each kind, strings of each kind, landmarks.
FIT_DOCS, FIT_STRINGS, LANDMARKS = 3_000, 8_000, 300
#: Decision values that describe a document, highest first.
TOP = 3
#: Strings that a task remembers before it starts afresh.
REMEMBERED = 150_000
_STEPS = [(a, b, c) for a in range(1, SPAN) for b in range(a + 1, SPAN) for c in range(b + 1, SPAN)]


def strings(text: str) -> set[str]:
    """The distinct lower-case words of a text, and again without what is not a letter.

    Runs of single letters count as one word, and long words are cut into pieces.
    """
    found, letters = set(), []

    def add(word: str) -> None:
        if not word.isalpha():
            plain = "".join(filter(str.isalpha, word))
            if len(plain) > 2:
                add(plain)
        if len(word) > PIECE:
            found.update(word[i : i + PIECE] for i in range(0, len(word) - PIECE // 2, PIECE // 2))
        elif word:
            found.add(word)

    for word in [*text.lower().split(), ""]:
        if len(word) == 1 and word.isalpha():
            letters.append(word)
            continue
        if len(letters) > 2:
            add("".join(letters))
        if letters:
            letters = []
        add(word)
    return found


def subsequences(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all strings: string number, subsequence number and weight, normalised per string."""
    flat = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    letter = (flat >= 97) & (flat <= 122)
    codes = np.where(letter, flat - 96, 27 + flat % 37)
    rows, keys, weights = [], [], []
    for a, b, c in _STEPS:
        end = len(flat) - c
        if end <= 0:
            continue
        at = np.flatnonzero(owner[:end] == owner[c:])
        rows.append(owner[at])
        number = (codes[at] << 18) | (codes[at + a] << 12) | (codes[at + b] << 6) | codes[at + c]
        keys.append((number * 0x9E3779B1 & 0xFFFFFFFF) >> (32 - BITS))
        weights.append(np.full(len(at), DECAY ** (c - 3)))
    if not rows:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    row, key, weight = np.concatenate(rows), np.concatenate(keys), np.concatenate(weights)
    norm = np.sqrt(np.bincount(row, weight**2, len(texts)))
    return row, key, weight / norm[row]


def _kernel(texts: list[str], landmarks: list[str]) -> np.ndarray:
    """Kernel values of every string with every landmark."""
    row, key, weight = subsequences(landmarks)
    used, column = np.unique(key, return_inverse=True)
    table = np.zeros((len(used) + 1, len(landmarks)), np.float32)
    np.add.at(table, (column, row), weight)
    out = np.zeros((len(texts), len(landmarks)), np.float32)
    for start in range(0, len(texts), 1000):
        row, key, weight = subsequences(texts[start : start + 1000])
        at = np.searchsorted(used, key)
        at[(at == len(used)) | (used[np.minimum(at, len(used) - 1)] != key)] = len(used)
        hit = at < len(used)
        row, at, weight = row[hit], at[hit], weight[hit]
        order = np.argsort(row, kind="stable")
        for part in np.array_split(order, max(1, len(order) // 50_000)):
            if len(part):
                own, first = np.unique(row[part], return_index=True)
                out[start + own] += np.add.reduceat(table[at[part]] * weight[part, None].astype(np.float32), first, axis=0)
    return out


def _machine(x: np.ndarray, y: np.ndarray, share: np.ndarray, strength: float = 1e-4) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, by Newton steps; the last is the bias.

    ``share`` says how much each row counts.
    """
    x = np.hstack([x, np.ones((len(x), 1))]).astype(np.float64)
    w = np.zeros(x.shape[1])
    for _ in range(30):
        inside = y * (x @ w) < 1
        xi, si = x[inside], share[inside]
        new = np.linalg.solve((xi * si[:, None]).T @ xi + strength * np.eye(len(w)), (xi * si[:, None]).T @ y[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


class StringModel:
    """A trained machine as a table of subsequence weights, with the bend from decision values to a score."""

    def __init__(self, toxic: dict[str, int], clean: list[str], seed: int = 0) -> None:
        """``toxic`` holds strings with the number of documents they mark, most first; half of the landmarks are its first."""
        some = np.random.default_rng(seed).choice(len(clean), min(LANDMARKS // 2, len(clean)), replace=False)
        landmarks = sorted({*list(toxic)[: LANDMARKS // 2], *(clean[i] for i in some)})
        values, vectors = np.linalg.eigh(_kernel(landmarks, landmarks).astype(np.float64))
        keep = values > 1e-4 * values.max()
        whiten = vectors[:, keep] / np.sqrt(values[keep])
        y = np.concatenate([np.ones(len(toxic)), -np.ones(len(clean))])
        counts = np.array([*toxic.values()], float)
        share = np.concatenate([counts / counts.sum(), np.full(len(clean), 1 / len(clean))]) / 2
        w = _machine(_kernel([*toxic, *clean], landmarks) @ whiten, y, share)
        row, key, weight = subsequences(landmarks)
        self.table = np.bincount(key, weight * (whiten @ w[:-1])[row], 1 << BITS).astype(np.float32)
        self.bias, self.bend = w[-1], np.array([0.0] * TOP + [-4.0])

    def decide(self, texts: list[str]) -> np.ndarray:
        """Decision value of each string; above 0 is toxic."""
        out = []
        for start in range(0, len(texts), 4_000):
            part = texts[start : start + 4_000]
            row, key, weight = subsequences(part)
            out.append(np.bincount(row, weight * self.table[key], len(part)) + self.bias)
        return np.concatenate([*out, np.empty(0)])

    def score(self, top: np.ndarray) -> np.ndarray:
        """Score from the highest decision values of documents."""
        return 1 / (1 + np.exp(-np.clip(np.clip(top, -2, 2) @ self.bend[:-1] + self.bend[-1], -30, 30)))

    def calibrate(self, top: np.ndarray, toxic: np.ndarray) -> None:
        """Fit the bend by logistic regression."""
        x = np.hstack([np.clip(top, -2, 2), np.ones((len(top), 1))])
        self.bend = np.zeros(TOP + 1)
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ self.bend, -30, 30)))
            slope = x.T @ (toxic - p) - self.bend
            # A curvature of 1/4 bounds the true one, so no step overshoots.
            self.bend = self.bend + np.linalg.solve(x.T @ x / 4 + np.eye(TOP + 1), slope)


class Reader:
    """Reads texts with a trained machine and remembers the decision values of their strings."""

    def __init__(self, model: StringModel) -> None:
        self.model, self.known = model, {}

    def worst(self, texts: list[str | None]) -> tuple[np.ndarray, list[list[str]]]:
        """The ``TOP`` highest decision values of each text, -2 where it has fewer strings, and these strings."""
        split = [strings(t or "") for t in texts]
        wanted = set().union(*split)
        missing = list(wanted - self.known.keys())
        if len(self.known) + len(missing) > REMEMBERED:
            self.known, missing = {}, list(wanted)
        self.known.update(zip(missing, self.model.decide(missing).tolist(), strict=True))
        best = [heapq.nlargest(TOP, own, key=self.known.__getitem__) for own in split]
        return np.array([[*(self.known[s] for s in own), *[-2.0] * (TOP - len(own))] for own in best]).reshape(-1, TOP), best


def _split(sample: DataFrame) -> DataFrame:
    """doc_id, toxic and the strings of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            own = [sorted(strings(t or "")) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), pa.array(own, pa.list_(pa.string()))], ["doc_id", "toxic", "words"])

    return sample.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"), "text").mapInArrow(run, "doc_id long, toxic int, words array<string>")


def _read(sample: DataFrame, model: StringModel) -> pd.DataFrame:
    """toxic, highest decision values and their strings for each text of a bounded sample."""
    sent = sample.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(sent.value)
        for batch in slices(batches):
            top, best = reader.worst(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(top.tolist(), pa.list_(pa.float64())), pa.array(best, pa.list_(pa.string()))], ["toxic", "top", "strings"])

    return sample.select(F.col("toxic").cast("int"), "text").mapInArrow(run, "toxic int, top array<double>, strings array<string>").toPandas()


def fit(docs: DataFrame, labels: DataFrame) -> StringModel | None:
    """Train on labelled documents: doc_id and text in ``docs``, doc_id and toxic (0 or 1) in ``labels``.

    At most ``FIT_DOCS`` documents of each kind are used, those whose ids have
    the smallest hashes.  Strings count as toxic when they occur in several
    toxic documents and hardly in clean ones.  Copies of one document are
    counted once, or every rare word of theirs would look like an insult.
    Returns None when either kind is missing.
    """
    labelled = checkpoint(labels.select("doc_id", "toxic").where("doc_id is not null").dropDuplicates(["doc_id"]), "toxicity-known")
    kinds = [rows_of_least_hash(labelled.where(F.col("toxic") == k), FIT_DOCS, "doc_id") for k in (0, 1)]
    chosen = checkpoint(kinds[0].unionByName(kinds[1]), "toxicity-labels")
    sample = checkpoint(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "toxicity-fit")

    # The smallest hashes over the words are mostly the same for near-copies, and differ between other texts.
    counted = _split(sample).withColumn("copy", F.slice(F.array_sort(F.transform("words", lambda w: F.xxhash64(w))), 1, 3))
    one_each = counted.groupBy("copy").agg(F.min_by(F.struct("toxic", "words"), "doc_id").alias("d")).select("d.toxic", F.explode("d.words").alias("word"))
    times = [F.count(F.when(F.col("toxic") == k, 1)).alias(f"n{k}") for k in (0, 1)]
    totals = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if not totals.get(0) or not totals.get(1):
        return None
    words = checkpoint(one_each.where("length(word) > 2").groupBy("word").agg(*times), "toxicity-words")
    share = F.col("n1") / float(totals[1]) / ((F.col("n0") + 0.5) / float(totals[0]))
    telling = words.where((F.col("n1") >= 3) & (share >= 8)).orderBy(F.desc("n1"), "word").limit(FIT_STRINGS)
    plain = words.where("n0 > 0").where(share < 2).orderBy(F.xxhash64("word"), "word").limit(FIT_STRINGS)
    toxic = {r.word: r.n1 for r in telling.collect()}
    clean = [r.word for r in plain.collect()]
    if not toxic or not clean:
        return None
    model = StringModel(toxic, clean)
    # The most toxic-looking strings of clean documents are the best counterexamples.
    wrong = _read(sample.where("toxic = 0"), model)["strings"]
    model = StringModel(toxic, sorted({*clean, *(s for own in wrong for s in own if len(s) > 2)} - toxic.keys()))
    seen = _read(sample, model)
    model.calibrate(np.stack(seen["top"].to_numpy()), seen["toxic"].to_numpy(float))
    return model


def score_rows(docs: DataFrame, model: StringModel | None, columns: list[str]) -> DataFrame:
    """(row, score) for every row of ``docs``: its ``columns`` (``["*"]`` for all) as a struct, and the toxicity of its text."""
    source = docs.select(F.struct(*columns).alias("row"), "text")
    if model is None:
        return source.select("row", F.lit(0.0).alias("score"))
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(sent.value)
        for batch in slices(batches):
            top, _ = reader.worst(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(sent.value.score(top))], ["row", "score"])

    return stored(source.mapInArrow(run, T.StructType([source.schema["row"], T.StructField("score", T.DoubleType())])), "toxicity-scores")


def score_toxicity(docs: DataFrame, model: StringModel | None) -> DataFrame:
    """(doc_id, score) for every row of ``docs``; score runs from 0 to 1.

    Only the text is looked at.  Null and empty texts get the score of a text
    without any suspicious string, repeated rows the same score, an empty
    table gives an empty result, and without a model every score is 0.
    """
    return score_rows(docs, model, ["doc_id"]).select(F.col("row.doc_id").cast("long").alias("doc_id"), "score")


def drop_toxic(docs: DataFrame, model: StringModel | None, limit: float) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``limit``, with all their columns.

    Each row is judged by itself, so one without a doc_id can go too.  Null and
    empty texts stay, as does everything without a model.
    """
    return score_rows(docs, model, ["*"]).where(F.col("score") < limit).select("row.*")
