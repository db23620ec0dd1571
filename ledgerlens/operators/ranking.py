"""Global ranking without a single-partition window.

A window with ``orderBy`` and no ``partitionBy`` moves every row to one task.
``global_rank`` instead cuts the sort key into value ranges at approximate
quantiles, numbers rows inside each range with a partitioned window, and adds
the row count of all earlier ranges. Equal keys always share a range, so the
result is the exact row number of a full sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_root


def global_rank(
    df: DataFrame,
    key: str,
    order: list[Column],
    descending: bool = True,
    rank_col: str = "rank",
    n_ranges: int | None = None,
) -> DataFrame:
    """Add ``rank_col``: 1-based row number of ``df`` sorted by ``order``.

    ``key`` is the numeric column ``order`` sorts on first (descending when
    ``descending``, NULLs last); the rest of ``order`` breaks ties and must
    make the order total for the rank to be deterministic.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    # The input is read three times (quantiles, range sizes, ranking); cut it
    # once so an expensive upstream (a scan and aggregation of facts) runs once.
    df = df.checkpoint()
    if n_ranges is None:
        n_ranges = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    k = F.col(key).cast("double")
    fractions = [i / n_ranges for i in range(1, n_ranges)]
    bounds: list[float] = []
    if fractions:
        row = df.agg(F.percentile_approx(k, fractions, 10000).alias("b")).first()
        bounds = sorted(set(row["b"] or []))
    arr = F.array(*[F.lit(b) for b in bounds]) if bounds else F.array().cast("array<double>")
    below = F.size(F.filter(arr, lambda b: b < k))
    if descending:
        range_id = F.when(k.isNull(), F.lit(len(bounds) + 1)).otherwise(F.lit(len(bounds)) - below)
    else:
        range_id = F.when(k.isNull(), F.lit(-1)).otherwise(below)
    tagged = df.withColumn("_range", range_id)
    sizes = tagged.groupBy("_range").count()
    offsets = sizes.select(
        "_range",
        F.coalesce(
            F.sum("count").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    # One row per value range: the size is bounded by n_ranges.
    within = Window.partitionBy("_range").orderBy(*order)
    return (
        tagged.join(F.broadcast(offsets), "_range")
        .withColumn(rank_col, F.col("_offset") + F.row_number().over(within))
        .drop("_range", "_offset")
    )
