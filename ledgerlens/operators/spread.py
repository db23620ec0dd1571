"""Joining facts to a per-company dimension without gathering a company's rows.

A plain join on the ticker sends every row of a company to one task once the
dimension is too large to broadcast, and later steps keep that layout. Here
each company's rows go to several parts, chosen by other columns, and the much
smaller dimension is repeated for every part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Parts per company. One company may hold a tenth of all rows.
PARTS = 32


def spread_join(facts: DataFrame, dimension: DataFrame, key: str, by: list[str], how: str = "inner") -> DataFrame:
    """``facts`` joined to ``dimension`` (unique in ``key``), each key's rows dealt out by the columns ``by``."""
    parts = dimension.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    part = F.pmod(F.xxhash64(*by), F.lit(PARTS)).cast("int")
    return facts.withColumn("_part", part).join(parts, [key, "_part"], how).drop("_part")


#: Rows of a lookup table that each task can hold.
HELD_ROWS = 500_000
#: Bits that tell every task which keys may be among those looked for.
FILTER_BITS = 1 << 25


def lookup_join(facts: DataFrame, lookup: DataFrame, key: str, by: list[str], how: str = "left") -> DataFrame:
    """The rows of ``spread_join``; facts are not moved if ``lookup``, which is counted for that, fits into each task."""
    if lookup.limit(HELD_ROWS + 1).count() <= HELD_ROWS:
        return facts.join(F.broadcast(lookup), key, how)
    return spread_join(facts, lookup, key, by, how)


def few_of_keys(rows: DataFrame, keys: DataFrame, key: list[str]) -> DataFrame:
    """The ``rows`` whose columns ``key`` are in ``keys``, a table of only these columns without repeats.

    For keys that few rows have. Most others are dropped by a bit map of fixed size before any row is moved.
    """
    place = F.pmod(F.xxhash64(*key), F.lit(FILTER_BITS)).cast("int")
    word, bit = F.shiftright(place, 6), place.bitwiseAND(63)
    bits = keys.groupBy(word.alias("_word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_bits"))
    possible = rows.withColumn("_word", word).join(F.broadcast(bits), "_word").where(F.getbit("_bits", bit) == 1)
    # Spark would move a semi join before the bit map.
    return possible.drop("_word", "_bits").join(keys, key)
