"""Exports: raw CSV datasets, dashboard snapshots and relational-database tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.view import financials_view
from ledgerlens.plans.companies import companies_from_raw
from ledgerlens.session import work_dir
from ledgerlens.sources.csv_files import read_raw_csv, write_raw_csv
from ledgerlens.sources.tables import FinTables
from ledgerlens.sources.versioned import commit_version, version_path

# Rows per INSERT batch of a database export.
DATABASE_BATCH_ROWS = 500


def export_raw_csv(raw: DataFrame, root: str) -> DataFrame:
    """Write raw rows as one headed CSV dataset per statement file, then read them back."""
    version = write_raw_csv(raw, root)
    return read_raw_csv(raw.sparkSession, version_path(root, version, "source_file"))


def raw_csv_export(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """CSV round trip of the raw statement rows through a fresh export folder."""
    raw = FinTables(spark, base_dir).raw_rows
    return export_raw_csv(raw, root or work_dir(spark, "raw_csv_export"))


def snapshot_view(view: DataFrame, root: str) -> DataFrame:
    """Write the whole view as a new snapshot version; return its row count as one row."""
    version, n_rows = commit_version(view, root)
    return view.sparkSession.createDataFrame([(n_rows,)], "n_rows bigint")


def view_snapshot(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Snapshot the serving view for dashboard reads and record its row count."""
    t = FinTables(spark, base_dir)
    view = financials_view(t.stored_facts, t.company_list, t.sector_map, t.core_metric_map)
    return snapshot_view(view, root or work_dir(spark, "view_snapshot"))


def export_to_database(
    tables: dict[str, DataFrame],
    url: str,
    properties: dict[str, str] | None = None,
    batch_rows: int = DATABASE_BATCH_ROWS,
) -> None:
    """Append each DataFrame to the database table of its name, ``batch_rows`` per INSERT batch.

    Write dimensions first (companies, core metrics), then facts, so foreign
    keys hold at every step; pass the tables in that order.
    """
    props = dict(properties or {})
    props["batchsize"] = str(batch_rows)
    for name, df in tables.items():
        df.write.jdbc(url, name, mode="append", properties=props)


def database_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The company, core-metric and fact tables in the order a database export writes them."""
    t = FinTables(spark, base_dir)
    companies = companies_from_raw(t.raw_rows, t.sector_map)
    return {
        "companies": companies,
        "core_metrics": t.core_metric_map.select("line_item", "metric_category"),
        "financial_statements": t.stored_facts.select(
            "id", "ticker", "statement_type", "line_item", "period", "value"
        ),
    }


# Jobs of this module that take (spark, tables folder) and return a DataFrame.
JOBS = (
    "raw_csv_export",
    "view_snapshot",
)
