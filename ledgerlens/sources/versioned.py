"""Versioned datasets: atomic replacement without deleting anything.

A job that "overwrites" a table writes a complete new version into its own
folder ``<root>/version-<id>/`` and, only after that write has committed,
appends one row (version, row count, time) to ``<root>/_log``. Readers take
the newest logged version, so they see either the old table or the new one,
never a half-written mix, and a rerun after a crash simply writes another
version. A job that adds rows logs its version as appended; readers then take
the newest complete version and everything appended after it. Earlier versions stay in place for audit or rollback.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: ``layout`` names the columns that a version's folders stand for, ``columns`` those of the dataset, without any that
#: only serve its layout; ``top`` is the largest value of a chosen column.
LOG_SCHEMA = "version string, n_rows bigint, appended boolean, layout string, columns array<string>, top bigint"


def new_version_id() -> str:
    """Sortable by commit time, unique across writers."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def commit_version(
    df: DataFrame,
    root: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    options: dict[str, str] | None = None,
    append: bool = False,
    top: str | None = None,
    hidden: str | None = None,
) -> tuple[str, int]:
    """Write ``df`` as a new version of the dataset at ``root``; return (version, rows).

    With ``append`` the rows join those of the current version instead of replacing them.
    The log keeps the largest value of the column ``top``, so that it can be had without reading the rows.
    The column ``hidden`` only serves the layout, and readers do not see it.
    """
    spark = df.sparkSession
    version = new_version_id()
    observation = Observation(f"rows-{version}")
    largest = F.max(top) if top else F.max(F.lit(None).cast("bigint"))
    writer = df.observe(observation, F.count(F.lit(1)).alias("n_rows"), largest.alias("top")).write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    layout, columns = ",".join(partition_by or []), [c for c in df.columns if c != hidden]
    writer.save(version_path(root, version, layout))
    n_rows = int(observation.get.get("n_rows", 0))
    log = spark.createDataFrame([(version, n_rows, append, layout, columns, observation.get.get("top"))], LOG_SCHEMA).withColumn("committed_at", F.current_timestamp())
    log.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/_log")
    return version, n_rows


def version_log(spark: SparkSession, root: str) -> DataFrame | None:
    """One row per committed version of ``root``; None before the first."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{root.rstrip('/')}/_log")
    except AnalysisException as exc:  # an absent log means nothing was committed yet
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def latest_version(spark: SparkSession, root: str) -> tuple[str, int] | None:
    """The newest committed (version, row count) of ``root``, or None."""
    log = version_log(spark, root)
    row = log.orderBy(F.desc("version")).select("version", "n_rows").first() if log is not None else None
    return (row["version"], row["n_rows"]) if row else None


def current_versions(spark: SparkSession, root: str) -> list[Row]:
    """The log rows of the versions that make up the dataset: the newest complete one and all appended since."""
    log = version_log(spark, root)
    if log is None:
        return []
    complete = log.where("NOT appended").agg(F.max("version")).first()[0]
    rows = log if complete is None else log.where(F.col("version") >= complete)
    return sorted(rows.select(*(c.split()[0] for c in LOG_SCHEMA.split(", "))).collect())


def version_path(root: str, version: str, layout: str | None = None) -> str:
    """Folder holding one version of the dataset at ``root``. With a ``layout``, versions are folders of one Spark table."""
    return f"{root.rstrip('/')}/version{'=' if layout else '-'}{version}"


def read_latest(spark: SparkSession, root: str, fmt: str = "parquet", schema: StructType | None = None, hidden: str | None = None, **options: str) -> DataFrame:
    """The current rows of the dataset at ``root``, with the column ``hidden`` if named.

    A ``schema`` is needed only if no version with a layout has rows.
    """
    found = current_versions(spark, root)
    if not found:
        raise FileNotFoundError(f"no committed version under {root}")
    reader = spark.read.format(fmt)
    if schema:
        reader = reader.schema(schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    # Versions with and without folders are read apart, as Spark expects one layout at a time.
    layouts: dict[str, list[str]] = {}
    for version in [v for v in found if v.n_rows] or found[-1:]:
        layouts.setdefault(version.layout or "", []).append(version_path(root, version.version, version.layout))
    frames = [(reader.option("basePath", root.rstrip("/")) if layout else reader).load(paths) for layout, paths in sorted(layouts.items())]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    if hidden and hidden not in rows.columns:
        rows = rows.withColumn(hidden, F.lit(None))
    return rows.select(*(found[-1]["columns"] or [c for c in rows.columns if c != hidden]), *([hidden] if hidden else []))


def create_table(spark: SparkSession, root: str, schema) -> str:
    """Start a dataset at ``root`` with an empty first version of the given schema."""
    version, _ = commit_version(spark.createDataFrame([], schema), root)
    return version
