"""Surrogate keys for new facts.

New ids continue above the largest stored id. Rows are dealt to buckets by the
hash of their key and numbered in key order within each bucket, after all rows
of earlier buckets. The same rows thus get the same ids however the data is
partitioned, also when a lost executor's tasks run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 4096


def fresh_ids(rows: DataFrame, stored: DataFrame | int | None, key: list[str]) -> DataFrame:
    """``rows`` with a unique BIGINT ``id`` above every id in ``stored``, a table or its largest id.

    ``key`` must be unique in ``rows``, which are read twice, to count and to number them: pass stored rows.
    """
    top = (stored.agg(F.max("id")).first()[0] if isinstance(stored, DataFrame) else stored) or 0
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64(*key), F.lit(BUCKETS)))
    counts = rows.groupBy("_bucket").agg(F.count("*").alias("_n"))
    earlier = F.sum("_n").over(Window.orderBy("_bucket")) - F.col("_n")
    offsets = F.broadcast(counts.select("_bucket", earlier.alias("_earlier")))  # one row per bucket
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy(*key))
    return rows.join(offsets, "_bucket").withColumn("id", F.lit(top).cast("bigint") + F.col("_earlier") + place).drop("_bucket", "_earlier")
