"""Allow and block URLs by a sorted array of digests.

The listed strings (host and start of path) are hashed to 64 bits and sorted.
Every executor maps the file into memory, so the list costs no heap and is
shared by all its tasks.  A URL is probed with each of its parent domains and
each listed length of path; a digest that is found counts only if the full
string stored beside it is equal.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.config import work_dir
from trellis.sources.storage import write_bytes

ALLOW, BLOCK = "allow", "block"


class DigestArray:
    """A list of (string, number) pairs in one file: counts, digests, numbers, ends of the strings, the strings."""

    def __init__(self, path: str) -> None:
        self.data = np.memmap(path, np.uint8, "r")
        n = int(self.data[:8].view(np.uint64)[0])
        self.digests = self.data[8 : 8 + 8 * n].view(np.uint64)
        self.numbers = self.data[8 + 8 * n : 8 + 16 * n].view(np.int64)
        self.ends = self.data[8 + 16 * n : 16 + 24 * n].view(np.int64)
        self.strings = self.data[16 + 24 * n :]

    @staticmethod
    def pack(entries: dict[str, int]) -> bytes:
        ordered = sorted((xxhash.xxh64_intdigest(s.encode()), s.encode(), number) for s, number in entries.items())
        columns = [np.array([e[0] for e in ordered], np.uint64), np.array([e[2] for e in ordered], np.int64)]
        ends = np.cumsum([0, *(len(e[1]) for e in ordered)], dtype=np.int64)
        return b"".join([np.uint64(len(ordered)).tobytes(), *(c.tobytes() for c in columns), ends.tobytes(), *(e[1] for e in ordered)])

    def find(self, wanted: list[bytes]) -> np.ndarray:
        """The number listed for each string, or -1."""
        digests = np.fromiter(map(xxhash.xxh64_intdigest, wanted), np.uint64, len(wanted))
        out = np.full(len(wanted), -1, np.int64)
        first = np.searchsorted(self.digests, digests)
        for k in np.flatnonzero(np.append(self.digests, np.uint64(0))[first] == digests):
            i = first[k]
            # Strings with one digest stand side by side.
            while i < len(self.digests) and self.digests[i] == digests[k]:
                if self.strings[self.ends[i] : self.ends[i + 1]].tobytes() == wanted[k]:
                    out[k] = self.numbers[i]
                    break
                i += 1
        return out


@functools.lru_cache(4)
def _mapped(name: str) -> DigestArray:
    return DigestArray(SparkFiles.get(name))


def _publish(spark: SparkSession, entries: dict[str, int]) -> str:
    """Store the list in the shared folder and have every executor fetch a copy; return its file name."""
    name = f"digests-{uuid.uuid4().hex}.bin"
    path = f"{work_dir(spark, 'url-filter')}/{name}"
    write_bytes(spark, path, DigestArray.pack(entries))
    spark.sparkContext.addFile(path)
    return name


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z as a-z; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], blocked_hosts: Iterable[str] = ()) -> DataFrame:
    """Judge every url of ``pages`` (page_id, url; other columns are ignored).

    A rule is (``allow`` or ``block``, host and start of path such as
    ``example.org/es/``).  It fits its host and all subdomains when the url's
    path starts with the rule's; the longest fitting rule wins, and of equally
    long ones that with the longer host.  Without a rule, urls on
    ``blocked_hosts`` and their subdomains are blocked and others allowed.
    Returns page_id, host, path, rule (null without one) and verdict.  Null
    urls and those without ``://`` have no host and are allowed, repeated rows
    are judged alike, and an empty table gives an empty result.
    """
    rules = list(rules)
    hosts = {text.partition("/")[0] for _, text in rules} | set(blocked_hosts)
    entries = {text: number for number, (_, text) in enumerate(rules)} | {host: len(rules) for host in blocked_hosts}
    name = _publish(pages.sparkSession, entries)
    labels = sorted({h.count(".") + 1 for h in hosts})
    lengths = sorted({len(text) - text.index("/") for _, text in rules})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = _mapped(name)
        for batch in batches:
            probes, owner, weight = [], [], []
            for k, (host, path) in enumerate(zip(batch.column("host").to_pylist(), batch.column("path").to_pylist(), strict=True)):
                parts = host.rsplit(".", labels[-1]) if labels and host else []
                for count in labels:
                    if count > host.count(".") + 1 or not parts:
                        break
                    domain = ".".join(parts[-count:])
                    for text in (domain, *(domain + path[:n] for n in lengths if len(path) >= n)):
                        probes.append(text.encode())
                        owner.append(k)
                        # A blocked host, which has no path, gives way to any rule.
                        weight.append((text != domain, len(text), len(domain)))
            best: dict[int, tuple] = {}
            found = listed.find(probes)
            for i in np.flatnonzero(found >= 0):
                best[owner[i]] = max(best.get(owner[i], ()), (*weight[i], int(found[i])))
            chosen = [best[k][-1] if k in best else None for k in range(batch.num_rows)]
            rule = [rules[c][1] if c is not None and c < len(rules) else None for c in chosen]
            verdict = [ALLOW if c is None else BLOCK if c == len(rules) else rules[c][0] for c in chosen]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rule, pa.string()), pa.array(verdict, pa.string())], [*batch.schema.names, "rule", "verdict"])

    rows = pages.select(F.col("page_id").cast("long"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    return rows.mapInArrow(run, "page_id long, host string, path string, rule string, verdict string")
