"""Stream sources, triggers and exactly-once batch logs shared by the streaming jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.sources.tables import table_path


@dataclass
class StreamPaths:
    """Where a streaming job keeps its checkpoint and its output."""

    checkpoint: str
    output: str

    @classmethod
    def under(cls, root: str) -> StreamPaths:
        root = root.rstrip("/")
        return cls(checkpoint=f"{root}/checkpoint", output=f"{root}/output")


def table_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A file stream over a Parquet table folder (new files are new rows)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def named_table_stream(
    spark: SparkSession,
    base_dir: str,
    name: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A file stream over ``<base_dir>/<name>.parquet``, whether that is one file or a folder.

    The one-entry brace pattern makes the source list the path itself, which
    a plain path would reject when it is a single file.
    """
    base = table_path(base_dir, name)
    folder, _, leaf = base.rpartition("/")
    return table_stream(spark, f"{folder}/{{{leaf}}}", schema, max_files_per_trigger)


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to drain its input; raise its failure if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


# ---------------------------------------------------------------- batch logs
#
# A foreachBatch sink may see the same batch id twice (a restart replays the
# last uncommitted micro-batch). Each write therefore carries a unique write
# id, and a small log records (batch_id, write_id) only after the write
# commits. Readers keep one logged write per batch id, so a replayed or
# half-written batch is never counted twice.

WRITE_LOG = "_writes"


def log_write(spark: SparkSession, root: str, batch_id: int, write_id: str) -> None:
    """Record that write ``write_id`` of micro-batch ``batch_id`` committed under ``root``."""
    entry = spark.createDataFrame([(batch_id, write_id)], "batch_id bigint, write_id string")
    entry.withColumn("logged_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(
        f"{root}/{WRITE_LOG}"
    )


WRITE_LOG_SCHEMA = "batch_id bigint, write_id string, logged_at timestamp"


def ensure_write_log(spark: SparkSession, root: str) -> None:
    """Create an empty write log at ``root`` unless one exists, before a stream starts."""
    if not _exists(spark, f"{root}/{WRITE_LOG}"):
        spark.createDataFrame([], WRITE_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/{WRITE_LOG}")


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return False
        raise


def committed_writes(spark: SparkSession, root: str) -> DataFrame:
    """One committed write id per batch id: the first one logged."""
    log = spark.read.parquet(f"{root}/{WRITE_LOG}")
    return log.groupBy("batch_id").agg(F.min_by("write_id", "logged_at").alias("write_id"))


def is_logged(spark: SparkSession, root: str, batch_id: int) -> bool:
    """Whether a write of ``batch_id`` already committed to ``root`` (log made by ``ensure_write_log``)."""
    log = spark.read.parquet(f"{root}/{WRITE_LOG}")
    return log.where(F.col("batch_id") == batch_id).limit(1).count() > 0
