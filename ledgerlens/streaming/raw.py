"""Streaming de-duplication of raw statement rows.

Two rows are repeats when all seven columns are equal, NULL equal to NULL
and NaN equal to NaN. The stream keeps every distinct row seen in its
checkpointed state (no watermark: a repeat arriving months later is still
dropped) and appends each new distinct row once to a Parquet sink whose
commit log makes the output exactly-once across restarts. Restated rows
(same key, another value or time) are distinct rows and all pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.schemas import RAW_ROW
from ledgerlens.session import work_dir
from ledgerlens.streaming.common import StreamPaths, named_table_stream, run_available

RAW_COLUMNS = [f.name for f in RAW_ROW.fields]


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Drop exact repeats; the value is compared with every NaN equal and -0.0 equal to 0.0."""
    canonical = F.when(F.isnan("value"), F.lit(float("nan"))).otherwise(F.col("value") + F.lit(0.0))
    keyed = rows.withColumn("_value_key", canonical)
    keys = [c if c != "value" else "_value_key" for c in RAW_COLUMNS]
    return keyed.dropDuplicates(keys).drop("_value_key")


def start_raw_dedup(rows: DataFrame, paths: StreamPaths, available_now: bool = True):
    """Start the de-duplicating stream over ``rows``; returns the streaming query."""
    writer = (
        distinct_rows(rows)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", paths.output)
        .option("checkpointLocation", paths.checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_raw_dedup(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Each distinct raw row once, after streaming the whole raw table."""
    paths = StreamPaths.under(root or work_dir(spark, "stream_raw_dedup"))
    run_available(start_raw_dedup(named_table_stream(spark, base_dir, "raw_statement_rows", RAW_ROW), paths))
    return spark.read.parquet(paths.output).select(*RAW_COLUMNS)


# Jobs of this module that take (spark, tables folder) and return a DataFrame.
JOBS = (
    "stream_raw_dedup",
)
