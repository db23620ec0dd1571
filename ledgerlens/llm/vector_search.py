"""Exact top-k search by inner product with a k-d tree per shard.

Vectors are dealt to shards. Each shard splits its vectors at medians into a
tree whose nodes keep the tight bounding box of their vectors. The inner
product of a query with any vector of a box is at most the sum of the larger
of the products with the box's two sides, so a query opens boxes from the best
bound down and stops when no bound reaches its kth score.

Queries first search one shard. The kth score found there goes along to all
other shards, which then open few boxes.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored

SHARD_VECTORS = 32_768
#: Queries that one task answers. They stream through it, so this bounds its time, not its memory.
QUERY_BLOCK = 262_144
LEAF_VECTORS = 128
NO_SCORE = -(1 << 62)


class KdTree:
    """Integer vectors in leaves of near-equal size; ``children`` is -1 for a leaf."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        order = np.arange(len(ids))
        self.spans, self.children, lows, highs = [], [], [], []
        pending = [(0, len(ids), -1)]
        while pending:
            a, b, parent = pending.pop()
            own = vectors[order[a:b]]
            low, high = own.min(0), own.max(0)
            node = len(self.spans)
            self.spans.append((a, b))
            self.children.append([])
            lows.append(low)
            highs.append(high)
            if parent >= 0:
                self.children[parent].append(node)
            if b - a > LEAF_VECTORS:
                axis, middle = int(np.argmax(high - low)), (b - a) // 2
                order[a:b] = order[a:b][np.argpartition(own[:, axis], middle)]
                pending += [(a, a + middle, node), (a + middle, b, node)]
        self.ids, self.vectors = ids[order], vectors[order].astype(np.float64)
        self.lows, self.highs = np.array(lows, np.float64), np.array(highs, np.float64)

    def search(self, query_id: int, query: np.ndarray, k: int, least: int) -> list[tuple[int, int]]:
        """The best ``k`` pairs (score, -id) whose score is ``least`` or more, leaving out ``query_id``."""
        bounds = np.maximum(self.lows * query, self.highs * query).sum(1)
        found: list[tuple[int, int]] = []
        boxes = [(-bounds[0], 0)]
        while boxes:
            bound, node = heapq.heappop(boxes)
            if -bound < least:
                break
            for child in self.children[node]:
                if bounds[child] >= least:
                    heapq.heappush(boxes, (-bounds[child], child))
            if self.children[node]:
                continue
            a, b = self.spans[node]
            scores = (self.vectors[a:b] @ query).astype(np.int64)
            for i in np.flatnonzero(scores >= least):
                if self.ids[a + i] == query_id:
                    continue
                pair = (int(scores[i]), -int(self.ids[a + i]))
                if len(found) < k:
                    heapq.heappush(found, pair)
                elif pair > found[0]:
                    heapq.heapreplace(found, pair)
            if len(found) == k:
                least = max(least, found[0][0])
        return sorted(found, reverse=True)


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """The first ``width`` components of the vectors as rows, with zeros after shorter ones."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector[:width]
    return rows


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best inner products of each query, ties to the smaller id.

    Both tables have ``vec_id`` and ``vector``, whole numbers whose inner
    products stay below 2**53; shorter vectors count as if zeros followed. A query never finds its own
    id. Fewer than ``k`` other vectors give as many rows. Every query goes to
    every shard, whose vectors come first and make the tree that then answers
    the queries as they stream by. Vectors are copied only once for each block of queries.
    """
    n_shards = max(1, -(-vectors.count() // SHARD_VECTORS))
    n_blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    shard, block = F.expr(f"int(pmod(xxhash64(vec_id), {n_shards}))"), F.expr(f"int(pmod(xxhash64(vec_id, 1), {n_blocks}))")
    blocks, shards = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))), F.sequence(F.lit(0), F.lit(n_shards - 1))
    sharded = vectors.select(shard.alias("shard"), blocks.alias("block"), F.lit(False).alias("asks"), "vec_id", "vector", F.lit(NO_SCORE).alias("least"))
    asked = queries.select("vec_id", "vector", shard.alias("home"), block.alias("block"))

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, own, tree = None, [], None
        for batch in batches:
            rows: list[tuple[int, int, int]] = []
            for (*here, asks), part in batch.groupby(["shard", "block", "asks"]):
                if here != place:
                    place, own, tree = here, [], None
                if not asks:
                    own.append(part[["vec_id", "vector"]])
                    continue
                if own:
                    members = pd.concat(own)
                    tree = KdTree(members["vec_id"].to_numpy(), matrix(members["vector"], max(1, members["vector"].map(len).max())))
                    own = []
                if tree:
                    for i, query, least in zip(part["vec_id"], matrix(part["vector"], tree.vectors.shape[1]), part["least"]):
                        rows += [(i, -other, score) for score, other in tree.search(i, query, k, least)]
            yield pd.DataFrame(rows, columns=["query_id", "vec_id", "score"], dtype=np.int64)

    def search(asking: DataFrame) -> DataFrame:
        met = sharded.union(asking.select("shard", "block", F.lit(True), "vec_id", "vector", "least"))
        dealt = met.repartition("shard", "block").sortWithinPartitions("shard", "block", "asks")
        return dealt.mapInPandas(searched, "query_id long, vec_id long, score long")

    at_home = stored(search(asked.withColumnRenamed("home", "shard").withColumn("least", F.lit(NO_SCORE))), "search-home")
    kth = at_home.groupBy(F.col("query_id").alias("vec_id")).agg(F.when(F.count("*") >= k, F.min("score")).alias("kth"))
    away = (
        asked.join(kth, "vec_id", "left")
        .withColumns({"shard": F.explode(shards), "least": F.coalesce("kth", F.lit(NO_SCORE))})
        .where("shard != home")
    )
    found = at_home.union(search(away)) if n_shards > 1 else at_home
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_vectors(rows: DataFrame, column: str, scale: int) -> DataFrame:
    """``vec_id, vector`` with every component scaled and rounded down; rows with missing or non-finite ones are left out."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(column, lambda x: F.floor(scale * x.cast("double")))
    return rows.where(F.col(column).isNotNull() & finite).select("vec_id", scaled.alias("vector"))
