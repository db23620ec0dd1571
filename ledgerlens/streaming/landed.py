"""Streaming jobs over landed statement lines.

* ``stream_landed_extract``: landed lines to raw long rows as they arrive.
  Cell rows of configured companies are appended per micro-batch; a
  per-company status (corrupt lines, cells) is kept beside them, and the
  served result keeps only companies whose status is ok, so a company's rows
  are withdrawn as soon as one corrupt line of it arrives. Once every line
  has arrived the result equals the batch extract.
* ``stream_landing_counts_hourly``: lines, cells, corrupt lines and tickers
  per UTC hour of landing time. No watermark is set, so no line is ever
  dropped as late; the hourly state stays bounded by the hours covered.
* ``stream_latest_landed_value``: latest value per fact key by landing time
  (ties by landing id), kept as a keyed table: each micro-batch appends the
  keys it changed, and a read takes each key's newest row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans.extract import landed_lines
from ledgerlens.schemas import LANDED_LINE
from ledgerlens.session import work_dir
from ledgerlens.sources.tables import FinTables
from ledgerlens.sources.versioned import commit_version, create_table, latest_version, read_latest
from ledgerlens.streaming.common import (
    StreamPaths,
    committed_writes,
    ensure_write_log,
    is_logged,
    log_write,
    named_table_stream,
    run_available,
)

LATEST_KEY = ["ticker", "statement_type", "line_item", "period"]


# ---------------------------------------------------------------- hourly counts


def hourly_landing_counts(lines: DataFrame) -> DataFrame:
    """Per one-hour tumbling window of ``fetched_at``: lines, cells, corrupt lines, tickers."""
    cells = F.when(F.col("corrupt_record").isNull() & F.col("cells").isNotNull(), F.size("cells")).otherwise(0)
    return (
        lines.groupBy(F.window("fetched_at", "1 hour"))
        .agg(
            F.count("*").alias("n_lines"),
            F.sum(cells).cast("bigint").alias("n_cells"),
            F.count_if(F.col("corrupt_record").isNotNull()).alias("n_corrupt"),
            F.size(F.collect_set("ticker")).cast("bigint").alias("n_tickers"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "n_lines",
            "n_cells",
            "n_corrupt",
            "n_tickers",
        )
    )


def start_landing_counts(lines: DataFrame, paths: StreamPaths, available_now: bool = True):
    """Keep the full hourly table current: every micro-batch commits a new version of it."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        commit_version(batch, paths.output)

    writer = (
        hourly_landing_counts(lines)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", paths.checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_landing_counts_hourly(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Hourly landing counts after streaming every landed line."""
    paths = StreamPaths.under(root or work_dir(spark, "stream_landing_counts_hourly"))
    run_available(start_landing_counts(named_table_stream(spark, base_dir, "landed_statements", LANDED_LINE), paths))
    return read_latest(spark, paths.output)


# ---------------------------------------------------------------- latest value per key


def latest_cells(lines: DataFrame) -> DataFrame:
    """Per fact key, the cell of the newest landing (ties by larger landing id)."""
    cells = lines.where(F.col("corrupt_record").isNull()).select(
        "ticker", "statement_type", "line_item", "fetched_at", "landing_id", F.explode("cells").alias("cell")
    )
    cells = cells.where(F.col("cell.value").isNotNull())
    return (
        cells.groupBy("ticker", "statement_type", "line_item", F.col("cell.period").alias("period"))
        .agg(F.max(F.struct("fetched_at", "landing_id", F.col("cell.value").alias("value"))).alias("s"))
        .select(*LATEST_KEY, "s.value", "s.fetched_at", "s.landing_id")
    )


def append_updates(batch: DataFrame, batch_id: int, root: str) -> None:
    """Append one micro-batch of updated keys to the keyed table's update log.

    Update mode emits, for every key touched by the batch, its running
    latest value, so a key's row from the newest batch is its current value.
    Writing costs O(batch), not O(table); a replayed batch is skipped.
    """
    spark = batch.sparkSession
    if is_logged(spark, root, batch_id):
        return
    write_id = uuid.uuid4().hex
    batch.select(
        *LATEST_KEY,
        "value",
        "fetched_at",
        "landing_id",
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        F.lit(write_id).alias("write_id"),
    ).write.mode("append").parquet(root)
    log_write(spark, root, batch_id, write_id)


COMPACTED = "_compacted"


def read_latest_values(spark: SparkSession, root: str) -> DataFrame:
    """The keyed table: per key, the row of the newest committed batch (one hash aggregation).

    When a compaction exists, only its snapshot and the batches after it are
    read; older batch files are skipped by their ``batch_id`` statistics.
    """
    rows = spark.read.parquet(root).join(committed_writes(spark, root), ["batch_id", "write_id"], "left_semi")
    rows = rows.select(*LATEST_KEY, "value", "fetched_at", "landing_id", "batch_id")
    if latest_version(spark, f"{root}/{COMPACTED}") is not None:
        base = read_latest(spark, f"{root}/{COMPACTED}")
        through = base.agg(F.max("batch_id")).first()[0]
        if through is not None:
            rows = rows.where(F.col("batch_id") > through).unionByName(base)
    return rows.groupBy(*LATEST_KEY).agg(
        F.max_by("value", "batch_id").alias("value"),
        F.max_by("fetched_at", "batch_id").alias("fetched_at"),
        F.max_by("landing_id", "batch_id").alias("landing_id"),
    )


def compact_latest_values(spark: SparkSession, root: str) -> int:
    """Snapshot the current value of every key so later reads skip the older batches.

    The snapshot is a new version under ``<root>/_compacted``, tagged with the
    newest batch it covers; nothing is deleted. Returns the rows written.
    """
    through = committed_writes(spark, root).agg(F.max("batch_id")).first()[0]
    if through is None:
        return 0
    current = read_latest_values(spark, root).withColumn("batch_id", F.lit(through).cast("bigint"))
    _, n_rows = commit_version(current, f"{root}/{COMPACTED}")
    return n_rows


def start_latest_values(lines: DataFrame, paths: StreamPaths, available_now: bool = True):
    """Start the latest-value stream over ``lines``; returns the streaming query."""
    ensure_write_log(lines.sparkSession, paths.output)

    def publish(batch: DataFrame, batch_id: int) -> None:
        append_updates(batch, batch_id, paths.output)

    writer = (
        latest_cells(lines)
        .writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", paths.checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_latest_landed_value(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The latest landed value of every fact key after streaming every landed line."""
    paths = StreamPaths.under(root or work_dir(spark, "stream_latest_landed_value"))
    run_available(start_latest_values(named_table_stream(spark, base_dir, "landed_statements", LANDED_LINE), paths))
    return read_latest_values(spark, paths.output)


# ---------------------------------------------------------------- continuous extract


STATUS_SCHEMA = "ticker string, corrupt_lines bigint, cells bigint, through_batch bigint"


class LandedExtractSink:
    """foreachBatch sink of the streaming extract: cell rows plus per-company status."""

    def __init__(self, company_list: DataFrame, root: str):
        self.company_list = company_list.select("ticker", "company_name")
        self.rows_root = f"{root}/rows"
        self.status_root = f"{root}/status"

    def prepare(self, spark: SparkSession) -> None:
        """Create the write log and an empty status table before the first batch."""
        ensure_write_log(spark, self.rows_root)
        if latest_version(spark, self.status_root) is None:
            create_table(spark, self.status_root, STATUS_SCHEMA)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = landed_lines(batch).join(self.company_list, "ticker").persist()
        try:
            if not is_logged(spark, self.rows_root, batch_id):
                write_id = uuid.uuid4().hex
                rows = lines.select(
                    "line_item",
                    F.explode("cells").alias("cell"),
                    "ticker",
                    "company_name",
                    "statement_type",
                ).select(
                    "line_item",
                    F.col("cell.period").alias("period"),
                    F.col("cell.value").alias("value"),
                    "ticker",
                    "company_name",
                    "statement_type",
                    F.lit(batch_id).cast("bigint").alias("batch_id"),
                    F.lit(write_id).alias("write_id"),
                )
                rows.write.mode("append").parquet(self.rows_root)
                log_write(spark, self.rows_root, batch_id, write_id)
            self._merge_status(lines, batch_id)
        finally:
            lines.unpersist()

    def _merge_status(self, lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        cells = F.when(F.col("corrupt_record").isNull() & F.col("cells").isNotNull(), F.size("cells")).otherwise(0)
        update = lines.groupBy("ticker").agg(
            F.count_if(F.col("corrupt_record").isNotNull()).alias("corrupt_lines"),
            F.sum(cells).cast("bigint").alias("cells"),
        )
        previous = read_latest(spark, self.status_root)
        if previous.where(F.col("through_batch") >= batch_id).limit(1).count() > 0:
            return
        update = previous.select("ticker", "corrupt_lines", "cells").unionByName(update)
        status = (
            update.groupBy("ticker")
            .agg(F.sum("corrupt_lines").alias("corrupt_lines"), F.sum("cells").alias("cells"))
            .withColumn("through_batch", F.lit(batch_id).cast("bigint"))
        )
        commit_version(status, self.status_root)

    def result(self, spark: SparkSession) -> DataFrame:
        """Rows of every company whose lines so far are all sound and hold some cell."""
        ok = read_latest(spark, self.status_root).where((F.col("corrupt_lines") == 0) & (F.col("cells") > 0))
        rows = spark.read.parquet(self.rows_root).join(
            committed_writes(spark, self.rows_root), ["batch_id", "write_id"], "left_semi"
        )
        return rows.join(ok.select("ticker"), "ticker", "left_semi").select(
            "line_item", "period", "value", "ticker", "company_name", "statement_type"
        )


def start_landed_extract(
    lines: DataFrame, company_list: DataFrame, root: str, available_now: bool = True
) -> tuple[LandedExtractSink, object]:
    """Start the streaming extract over ``lines``; returns the sink (to read results) and the query."""
    sink = LandedExtractSink(company_list, f"{root}/output")
    sink.prepare(lines.sparkSession)
    writer = lines.writeStream.foreachBatch(sink).option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return sink, writer.start()


def stream_landed_extract(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Raw long rows from streaming every landed line, failed companies withdrawn."""
    t = FinTables(spark, base_dir)
    root = root or work_dir(spark, "stream_landed_extract")
    sink, query = start_landed_extract(
        named_table_stream(spark, base_dir, "landed_statements", LANDED_LINE), t.company_list, root
    )
    run_available(query)
    return sink.result(spark)


# Jobs of this module that take (spark, tables folder) and return a DataFrame.
JOBS = (
    "stream_landed_extract",
    "stream_landing_counts_hourly",
    "stream_latest_landed_value",
)
