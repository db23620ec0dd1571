"""Extract: landed wide statement lines to raw long rows.

A landed line holds one line item of one company's statement with a list of
(period, value) cells. The extract keeps configured companies only, rejects
a company whole when any of its lines is corrupt or when its lines hold no
cell at all, and emits one row per cell of every other line (NULL values
kept, nothing de-duplicated, trimmed or re-cased).

The per-company verdict is one aggregation over the landed lines, combined
before the shuffle; the lines of the passing companies are then dealt out to
several tasks each, so a company with many lines is never gathered in one.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import statement_type_of
from ledgerlens.operators.spread import spread_join
from ledgerlens.schemas import LANDED_LINE, STATEMENT_FILES
from ledgerlens.session import work_dir
from ledgerlens.sources.csv_files import read_raw_csv, write_raw_csv
from ledgerlens.sources.intermediate import stored
from ledgerlens.sources.tables import FinTables
from ledgerlens.sources.versioned import commit_version, version_path

LOG = logging.getLogger(__name__)

FILE_OF_TYPE = {kind: name for name, kind in STATEMENT_FILES.items()}


def landed_lines(landed: DataFrame) -> DataFrame:
    """Landed lines projected onto the fixed landing schema (column order and types)."""
    return landed.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LANDED_LINE.fields])


def _cells_of_line():
    """Cells a line contributes: corrupt lines and NULL or empty lists add 0."""
    return F.when(F.col("corrupt_record").isNull() & F.col("cells").isNotNull(), F.size("cells")).otherwise(0)


def ticker_status(landed: DataFrame, company_list: DataFrame) -> DataFrame:
    """Per configured ticker: cells per statement type, corrupt lines and ok/failed.

    Lines are counted per ticker before anything is joined, so a company with
    many lines is never gathered in one task.
    """
    kinds = ("income", "balance", "cashflow")
    cells = _cells_of_line()
    counts = landed_lines(landed).groupBy("ticker").agg(
        *[F.sum(F.when(F.col("statement_type") == kind, cells).otherwise(0)).alias(f"{kind}_rows") for kind in kinds],
        F.count_if(F.col("corrupt_record").isNotNull()).alias("corrupt_lines"),
        F.sum(cells).alias("all_cells"),
    )
    zero = F.lit(0).cast("bigint")
    result = company_list.select("ticker").join(counts, "ticker", "left").select(
        "ticker",
        *[F.coalesce(c, zero).cast("bigint").alias(c) for c in (*(f"{kind}_rows" for kind in kinds), "corrupt_lines", "all_cells")],
    )
    failed = (F.col("corrupt_lines") > 0) | (
        (F.col("income_rows") == 0) & (F.col("balance_rows") == 0) & (F.col("cashflow_rows") == 0)
    )
    return result.withColumn("status", F.when(failed, F.lit("failed")).otherwise(F.lit("ok")))


def extract_rows(landed: DataFrame, company_list: DataFrame) -> DataFrame:
    """Raw long rows of every configured company that did not fail.

    Each company's lines meet its verdict in several tasks.
    """
    lines = landed_lines(landed)
    verdict = lines.groupBy("ticker").agg(
        F.count_if(F.col("corrupt_record").isNotNull()).alias("corrupt_lines"),
        F.sum(_cells_of_line()).alias("all_cells"),
    )
    passing = verdict.where((F.col("corrupt_lines") == 0) & (F.col("all_cells") > 0)).select("ticker")
    named = company_list.select("ticker", "company_name").join(passing, "ticker")
    cells = spread_join(lines, named, "ticker", ["landing_id"])
    return cells.select("ticker", "company_name", "statement_type", "line_item", F.explode("cells").alias("cell")).select(
        "line_item",
        F.col("cell.period").alias("period"),
        F.col("cell.value").alias("value"),
        "ticker",
        "company_name",
        "statement_type",
    )


def extract_statements(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Write the landed statements of non-failed companies as raw CSV datasets below ``root``; return their rows."""
    t = FinTables(spark, base_dir)
    root = root or work_dir(spark, "extract_statements")
    run = extract_job(t.landed, t.company_list, f"{root}/raw_csv", f"{root}/status")
    if run.csv_version is None:
        return run.rows
    written = read_raw_csv(spark, version_path(f"{root}/raw_csv", run.csv_version, "source_file"))
    return written.withColumn("statement_type", statement_type_of("source_file")).select(run.rows.columns)


def extract_ingest_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per configured ticker: landed cells per statement type, corrupt lines and status."""
    t = FinTables(spark, base_dir)
    return ticker_status(t.landed, t.company_list).drop("all_cells")


@dataclass
class ExtractRun:
    """What an extract run produced: rows, per-company status and the versions written."""

    rows: DataFrame
    status: DataFrame
    csv_version: str | None
    status_version: str


def extract_job(landed: DataFrame, company_list: DataFrame, csv_root: str, status_root: str) -> ExtractRun:
    """Write one headed CSV dataset per statement type (types without rows get none)
    as a new version of ``csv_root``, and the per-ticker status to ``status_root``."""
    rows = extract_rows(landed, company_list)
    status = ticker_status(landed, company_list).drop("all_cells")
    status_version, _ = commit_version(status, status_root)
    if rows.limit(1).count() == 0:
        # No company succeeded: write no statement dataset at all.
        return ExtractRun(rows, status, None, status_version)
    csv_version = write_raw_csv(rows.withColumn("source_file", file_of_type()), csv_root)
    return ExtractRun(rows, status, csv_version, status_version)


def file_of_type() -> Column:
    """The raw statement file that holds rows of a statement type."""
    return F.coalesce(*[F.when(F.col("statement_type") == k, F.lit(f)) for k, f in FILE_OF_TYPE.items()])


def refreshed_rows(landed: DataFrame, previous: DataFrame, company_list: DataFrame) -> DataFrame:
    """The new fetch's rows, and the ``previous`` rows of every configured company that it has none of.

    ``fetch`` tells them apart; no company has rows of both.
    """
    new = stored(extract_rows(landed, company_list), "new-fetch").withColumns({"source_file": file_of_type(), "fetch": F.lit("new")})
    missing = company_list.select("ticker", "company_name").join(new.select("ticker").distinct(), "ticker", "left_anti")
    kept = spread_join(previous.drop("company_name"), missing, "ticker", ["line_item", "period"])
    kept = kept.withColumns({"statement_type": statement_type_of("source_file"), "fetch": F.lit("previous")})
    return new.unionByName(kept.select(new.columns))


def refresh_raw_statements(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Replace the raw statement files by a new fetch; companies that it lacks keep their previous rows.

    The files below ``root`` are written as a new version, so readers see the
    previous ones until all are complete. The companies kept are written beside
    them, with their number of rows.
    """
    t = FinTables(spark, base_dir)
    root = root or work_dir(spark, "refresh_raw_statements")
    rows = stored(refreshed_rows(t.landed, t.raw_rows, t.company_list), "refreshed-rows")
    kept = rows.where("fetch = 'previous'").groupBy("ticker", "company_name").agg(F.count("*").alias("n_rows"))
    _, n_kept = commit_version(kept, f"{root}/kept_companies")
    LOG.info("%d companies keep the rows of the previous fetch", n_kept)
    write_raw_csv(rows, f"{root}/raw_csv")
    return rows.drop("source_file")


# Jobs of this module that take (spark, tables folder) and return a DataFrame.
JOBS = (
    "extract_statements",
    "extract_ingest_status",
    "refresh_raw_statements",
)
