"""Exact similarity joins that never compare all pairs.

Both joins generate candidate pairs from shared signatures and then verify
each candidate exactly, so every true pair is found and no false pair is kept.
A signature covers nearly all of a string or a good part of a set, so what many
of them have in common, such as a long prefix or a frequent token, makes no
candidates by itself.

* Edit distance: two strings within ``k`` edits become equal when at most
  ``k`` characters are deleted from each. Strings are joined on hashes of what
  is left after such deletions; ``levenshtein`` with a threshold then verifies.
* Jaccard: the similarity bounds how many tokens only one of two sets has.
  With tokens dealt by hash to more segments than that, linked sets agree on a
  whole segment (pigeonhole). Sets are joined on their segments.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_root

#: An odd number and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
UNBASE = pow(BASE, -1, 1 << 64)
#: Strings whose hashes one task makes.
HASHED_PER_TASK = 2000


@lru_cache(maxsize=512)
def _kept_runs(length: int, deleted: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs left after each way to delete ``deleted`` of ``length`` characters."""
    ways = list(combinations(range(length), deleted))
    places = np.array(ways, np.int32).reshape(len(ways), deleted)
    edge = np.zeros((len(places), 1), np.int32)
    return np.hstack([edge, places + 1]), np.hstack([places, edge + length])


def deletion_hashes(text: str, most: int) -> np.ndarray:
    """Hashes of all strings that ``text`` becomes when at most ``most`` characters are deleted."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
    codes = (codes * np.uint64(BASE)) ^ (codes * np.uint64(BASE) >> np.uint64(29))
    powers = np.cumprod(np.full(len(codes), BASE, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * powers, dtype=np.uint64)])
    found = []
    for deleted in range(min(most, len(codes)) + 1):
        starts, ends = _kept_runs(len(codes), deleted)
        # Characters after a deletion move one place to the left.
        shifts = np.array([pow(UNBASE, i, 1 << 64) for i in range(deleted + 1)], np.uint64)
        found.append(((sums[ends] - sums[starts]) * shifts).sum(axis=1, dtype=np.uint64))
    return np.unique(np.concatenate(found)).view(np.int64)


def edit_distance_pairs(strings: DataFrame, column: str, max_distance: int = 2) -> DataFrame:
    """Pairs ``(a, b)``, ``a < b``, of distinct strings within ``max_distance`` edits.

    A string of ``n`` characters yields about ``n ** k / k!`` hashes for ``k``
    edits, which suits labels but not long texts. The work grows with the
    number of strings and of pairs that are alike.
    """
    k = int(max_distance)
    checkpoint_root(strings.sparkSession)
    words = strings.select(F.col(column).alias("w")).where(F.col("w").isNotNull()).distinct()
    # Numbers stand for the strings in the join; they must not change when a task runs again.
    words = words.withColumn("id", F.monotonically_increasing_id()).checkpoint()

    @F.pandas_udf("array<bigint>")
    def hashes(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: deletion_hashes(text, k))

    tasks = 1 + words.count() // HASHED_PER_TASK
    keys = words.repartition(tasks, "id").select("id", F.explode(hashes("w")).alias("key"))
    candidates = (
        keys.select("key", F.col("id").alias("id_a"))
        # Spark takes the many hashes for as small as their strings, and would send them all to the driver.
        .join(keys.select("key", F.col("id").alias("id_b")).hint("merge"), "key")
        .where("id_a < id_b")
        .select("id_a", "id_b")
        .distinct()
    )
    pairs = candidates.join(words.select(F.col("id").alias("id_a"), F.col("w").alias("x")), "id_a").join(
        words.select(F.col("id").alias("id_b"), F.col("w").alias("y")), "id_b"
    )
    pairs = pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
    distance = F.levenshtein("a", "b", k)
    return pairs.withColumn("distance", distance).where((F.col("distance") >= 0) & (F.col("distance") <= k))


def jaccard_pairs(memberships: DataFrame, entity: str, token: str, threshold: float) -> DataFrame:
    """Pairs ``(a, b)``, ``a < b``, whose token sets have Jaccard similarity >= ``threshold``.

    ``memberships`` holds one row per (entity, token); repeats are ignored.
    Returns ``a, b, n_a, n_b, n_common, similarity``.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be in (0, 1]")
    checkpoint_root(memberships.sparkSession)
    rows = memberships.select(F.col(entity).alias("e"), F.col(token).alias("t")).distinct()
    # Sets of numbers intersect much faster than sets of texts.
    numbers = rows.select("t").distinct().withColumn("id", F.monotonically_increasing_id()).checkpoint()
    sets = rows.join(numbers, "t").groupBy("e").agg(F.collect_list("id").alias("ids")).withColumn("n", F.size("ids")).checkpoint()

    def segments(smaller: Column) -> Column:
        """One more than the tokens that only one of two linked sets can have, of which the smaller has so many."""
        return F.floor(smaller * F.lit((1 - threshold) / threshold) + F.lit(1e-9)).cast("int") + 1

    def signed(parts: Column) -> DataFrame:
        """A row for each segment of each set; one without tokens has the signature 0."""
        dealt = F.transform("ids", lambda x: F.struct(F.pmod(F.xxhash64(x), F.col("parts")).cast("int").alias("i"), F.xxhash64(x, F.lit(1)).alias("h")))
        empty = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: F.struct(i.alias("i"), F.lit(0).cast("bigint").alias("h")))
        cut = sets.select("e", F.explode(parts).alias("parts"), "ids").select("e", "parts", F.explode(F.concat(dealt, empty)).alias("s"))
        return cut.groupBy("e", "parts", "s.i").agg(F.bit_xor("s.h").alias("signature")).join(sets, "e")

    # The larger set is cut in every way that a smaller one linked with it can be.
    least = F.ceil(F.col("n") * F.lit(threshold) - F.lit(1e-9))
    small = signed(F.array(segments(F.col("n")))).alias("small")
    large = signed(F.sequence(segments(least), segments(F.col("n")))).alias("large")
    common = F.size(F.array_intersect("small.ids", "large.ids"))
    union = F.col("small.n") + F.col("large.n") - common
    # Compare in integers: common >= threshold * union, without float error.
    links = small.join(
        large.hint("merge"),
        (F.col("small.parts") == F.col("large.parts"))
        & (F.col("small.i") == F.col("large.i"))
        & (F.col("small.signature") == F.col("large.signature"))
        & (F.col("small.e") != F.col("large.e"))
        & (F.col("small.n") <= F.col("large.n"))
        & (F.col("small.n") >= F.ceil(F.col("large.n") * F.lit(threshold) - F.lit(1e-9)))
        & (common >= F.ceil(union * F.lit(threshold) - F.lit(1e-9))),
    )
    first = F.col("small.e") < F.col("large.e")
    n_small, n_large = F.col("small.n").cast("bigint"), F.col("large.n").cast("bigint")
    return (
        links.select(
            F.least("small.e", "large.e").alias("a"),
            F.greatest("small.e", "large.e").alias("b"),
            F.when(first, n_small).otherwise(n_large).alias("n_a"),
            F.when(first, n_large).otherwise(n_small).alias("n_b"),
            common.cast("bigint").alias("n_common"),
        )
        .distinct()
        .withColumn("similarity", (F.col("n_common") / (F.col("n_a") + F.col("n_b") - F.col("n_common"))).cast("double"))
    )
