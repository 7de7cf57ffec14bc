"""Byte-pair encoding and decoding of texts with a word-end vocabulary.

The pairs of neighbouring symbols of a piece are the leaves of a segment tree
that keeps the smallest (rank, place) of every subtree.  The root is the next
merge: the leftmost of the lowest rank.  A merge changes three leaves, each in
logarithmic time, so a piece of n characters takes n log n steps however long
it is.  The trees of all short pieces of a batch are updated together with
NumPy; long pieces have a tree of their own.  A task remembers the words it
has encoded.
"""

from __future__ import annotations

import copy
import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trellis.llm.batches import slices

#: Characters of the words that a task remembers before it starts afresh.
REMEMBERED = 1_000_000
#: Leaves of the trees that are updated together; a power of two.
SHORT = (8, 16, 32)
_NONE = 1 << 62
# Characters of Unicode's White_Space property.
_SPACE = r"\x09-\x0D\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
# str.split() also cuts at these four separators, which are ordinary characters here.
_SEPARATORS = regex.compile("[\x1c-\x1f]")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself where it is printable, else one from U+0100 on."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def merge_pairs(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Apply ``merges`` ((left, right) -> (rank, merged)) to ``symbols``, lowest rank first, then leftmost."""
    n = len(symbols)
    if n < 2:
        return symbols
    size = 1 << (n - 2).bit_length() if n > 2 else 1
    tree = [_NONE] * (2 * size)
    symbols, after, before = list(symbols), list(range(1, n + 1)), list(range(-1, n - 1))

    def leaf(i: int) -> int:
        found = merges.get((symbols[i], symbols[after[i]])) if after[i] < n else None
        return found[0] << 32 | i if found else _NONE

    def put(i: int, value: int) -> None:
        k = i + size
        tree[k] = value
        while k > 1:
            k >>= 1
            low = min(tree[2 * k], tree[2 * k + 1])
            if tree[k] == low:
                break
            tree[k] = low

    tree[size : size + n - 1] = [leaf(i) for i in range(n - 1)]
    for k in range(size - 1, 0, -1):
        tree[k] = min(tree[2 * k], tree[2 * k + 1])
    while tree[1] != _NONE:
        i = tree[1] & 0xFFFFFFFF
        gone = after[i]
        symbols[i] = merges[symbols[i], symbols[gone]][1]
        after[i] = after[gone]
        if after[gone] < n:
            before[after[gone]] = i
        if gone < n - 1:
            put(gone, _NONE)
        put(i, leaf(i))
        if before[i] >= 0:
            put(before[i], leaf(before[i]))
    out, i = [], 0
    while i < n:
        out.append(symbols[i])
        i = after[i]
    return out


class WordBpe:
    """Encoder and decoder for one vocabulary file: NFC, lower case, white space dropped, a mark at each piece's end."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        model, pieces = spec["model"], spec["pre_tokenizer"]["pretokenizers"]
        if spec["decoder"] is not None or not model["end_of_word_suffix"] or [p["type"] for p in pieces] != ["Split", "ByteLevel"]:
            raise ValueError("the vocabulary must mark word ends, split by a pattern and have no decoder")
        self.ids: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"]
        self.merges = {(self.ids[a], self.ids[b]): (rank, self.ids[a + b]) for rank, (a, b) in enumerate(model["merges"])}
        pairs = np.array([a << 32 | b for a, b in self.merges], np.int64)
        self.rank_of = np.argsort(pairs)
        self.pairs, self.merged = pairs[self.rank_of], np.array([m for _, m in self.merges.values()], np.int64)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (self.ids | self.special).items()}
        self.pieces = regex.compile(pieces[0]["pattern"]["Regex"].replace(r"\s", _SPACE))
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        letters = byte_characters()
        self.inner = np.array([self.ids[x] for x in letters], np.int64)
        self.last = np.array([self.ids[x + self.suffix] for x in letters], np.int64)
        self.packed: dict[str, bytes]
        self.decoded: dict[str, str]
        self.forget()

    def _leaves(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """(rank, place) of pairs of symbols as one number; symbols below 0 are ends and pair with nothing."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (right >= 0), self.rank_of[at] << 32 | place, _NONE)

    def _merge_rows(self, symbols: np.ndarray) -> np.ndarray:
        """Merge the symbols of every row at once; -1 stands before the first and after the last, and for merged ones."""
        rows, size = len(symbols), symbols.shape[1] - 1
        after, before = np.tile(np.arange(1, size + 2), (rows, 1)), np.tile(np.arange(-1, size), (rows, 1))
        tree = np.full((rows, 2 * size), _NONE)
        tree[:, size:] = self._leaves(symbols[:, :-1], symbols[:, 1:], np.arange(size))
        level = size // 2
        while level:
            tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])
            level //= 2
        live = np.arange(rows)
        while len(live := live[tree[live, 1] != _NONE]):
            root = tree[live, 1]
            i = root & 0xFFFFFFFF
            gone = after[live, i]
            right, left = after[live, gone], before[live, i]
            symbols[live, i], symbols[live, gone] = self.merged[root >> 32], -1
            after[live, i], before[live, right] = right, i
            tree[live, size + gone] = _NONE
            tree[live, size + i] = self._leaves(symbols[live, i], symbols[live, right], i)
            tree[live, size + left] = self._leaves(symbols[live, left], symbols[live, i], left)
            row, node = np.tile(live, 3), np.concatenate((gone, i, left)) + size
            while node[0] > 1:
                node >>= 1
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
        return symbols

    def _encode_pieces(self, pieces: list[str]) -> tuple[dict[str, bytes], dict[str, str]]:
        """Packed ids and token strings of each piece."""
        packed, decoded, raw = {}, {}, [p.encode() for p in pieces]
        lengths = np.array([len(r) for r in raw], np.int64)
        least = 0
        for size in SHORT:
            chosen = np.flatnonzero((lengths > least) & (lengths < size))
            least = size - 1
            if len(chosen):
                counts = lengths[chosen]
                codes = np.frombuffer(b"".join([raw[k] for k in chosen]), np.uint8)
                ends = np.cumsum(counts)
                ids = self.inner[codes]
                ids[ends - 1] = self.last[codes[ends - 1]]
                symbols = np.full((len(chosen), size + 1), -1, np.int64)
                symbols[np.repeat(np.arange(len(chosen)), counts), np.arange(len(codes)) - np.repeat(ends - counts, counts) + 1] = ids
                symbols = self._merge_rows(symbols)
                kept = symbols >= 0
                flat, ends = symbols[kept], np.cumsum(kept.sum(axis=1)).tolist()
                block, names = flat.astype("<u4").tobytes(), [self.tokens[i] for i in flat.tolist()]
                for k, start, end in zip(chosen.tolist(), [0, *ends], ends):
                    packed[pieces[k]], decoded[pieces[k]] = block[4 * start : 4 * end], " ".join(names[start:end])
        for k in np.flatnonzero(lengths > least):
            ids = self.inner[list(raw[k])].tolist()
            ids = merge_pairs([*ids[:-1], int(self.last[raw[k][-1]])], self.merges)
            packed[pieces[k]], decoded[pieces[k]] = np.array(ids, "<u4").tobytes(), self.decode(ids)
        return packed, decoded

    def _learn(self, words: set[str]) -> None:
        """Encode runs of characters without white space and remember them."""
        pieces: list[str] = []
        ends = []
        for word in words:
            for part in self.marks.split(word) if self.marks and "<" in word else (word,):
                if part in self.special:
                    pieces.append(part)
                else:
                    # Each character is lowered by itself: a final sigma is no special case.
                    part = part if part.isascii() else unicodedata.normalize("NFC", part).replace("Σ", "σ")
                    pieces += self.pieces.findall(part.lower())
            ends.append(len(pieces))
        packed, decoded = self._encode_pieces(list(set(pieces) - self.special.keys()))
        packed |= {t: i.to_bytes(4, "little") for t, i in self.special.items()}
        decoded |= {t: t for t in self.special}
        start = 0
        for word, end in zip(words, ends, strict=True):
            own = pieces[start:end]
            self.packed[word] = b"".join([packed[p] for p in own])
            self.decoded[word] = " ".join([decoded[p] for p in own])
            start = end

    def forget(self) -> None:
        """Drop the remembered words."""
        self.packed, self.decoded, self.held = {}, {}, 0

    def encode(self, texts: list[str]) -> list[tuple[bytes, str]]:
        """Each text's ids, packed as little-endian unsigned 32-bit integers, and the text that they decode to."""
        split = [[w for w in regex.split(f"[{_SPACE}]+", t) if w] if _SEPARATORS.search(t) else t.split() for t in texts]
        wanted = set().union(*split)
        missing = wanted - self.packed.keys()
        if self.held + sum(map(len, missing)) > REMEMBERED:
            self.forget()
            missing = wanted
        self._learn(missing)
        self.held += sum(map(len, missing))
        packed, decoded = self.packed, self.decoded
        return [(b"".join([packed[w] for w in words]), " ".join([decoded[w] for w in words])) for words in split]

    def decode(self, ids: list[int]) -> str:
        """The token strings of ``ids``, special ones too, with a space between each two."""
        return " ".join([self.tokens[i] for i in ids])


def encode_texts(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """(doc_id, ids, decoded) for every row of ``docs`` (doc_id, text; other columns are ignored).

    ids holds the token ids as little-endian unsigned 32-bit integers, decoded
    the text that they stand for.  Null and empty texts have no tokens and
    decode to an empty text; repeated rows give repeated results, an empty
    table an empty one.  The vocabulary file is read once, where this is
    called, and sent to the executors; its size does not depend on ``docs``.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        sent = docs.sparkSession.sparkContext.broadcast(WordBpe(file.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each task remembers words of its own: what a worker kept would be missing to the jobs that it serves next.
        coder = copy.copy(sent.value)
        coder.forget()
        for batch in slices(batches):
            coded = coder.encode([text or "" for text in batch.column(1).to_pylist()])
            columns = [batch.column(0), pa.array([c[0] for c in coded], pa.binary()), pa.array([c[1] for c in coded], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary, decoded string")
