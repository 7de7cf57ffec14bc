"""Bounded samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rows_of_least_hash(rows: DataFrame, most: int, key: str) -> DataFrame:
    """At most ``most`` of ``rows``, those with the smallest hashes of ``key``.

    A first filter on the hash, set from the number of rows, leaves hardly more
    than that, however many there are to choose from.
    """
    total = rows.count()
    place = F.xxhash64(key)
    if total > most:
        share = min(1.0, (most + 8 * most**0.5 + 50) / total)
        rows = rows.where(place <= int(-(2**63) + share * (2**64 - 2**12)))
    return rows.orderBy(place, key).limit(most)
