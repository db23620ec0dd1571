"""Intermediate tables in the session's shared working folder, and bounded samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.intermediate import stored

__all__ = ["few_of", "stored"]


def few_of(rows: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` of ``rows``, those whose ``key`` has the smallest hashes, and so the same ones in every run.

    Rows with larger hashes are dropped before the rest is sorted, so little more than the result moves.
    """
    n, order = rows.count(), F.shiftrightunsigned(F.xxhash64(key), 32)
    if n > most:
        rows = rows.where(order < int((1.2 * most + 100) / n * 2**32))
    return rows.orderBy(order, key).limit(most)
