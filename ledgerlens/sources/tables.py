"""Loading the statement tables from a folder of Parquet files.

Each table is one Parquet dataset named ``<table>.parquet`` below a base
folder. Reading is lazy: only the columns and rows a query touches are
scanned, because Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.schemas import DEFAULT_AUDIT_TERMS, DEFAULT_CORE_METRICS

TABLES = (
    "raw_statement_rows",
    "landed_statements",
    "stored_facts",
    "company_list",
    "sector_map",
    "ticker_aliases",
    "core_metric_map",
    "audit_terms",
)


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` below a table-set folder."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table of a table-set folder, read lazily."""
    return spark.read.parquet(table_path(base_dir, name))


@dataclass
class FinTables:
    """The statement tables of one base folder, read on first use."""

    spark: SparkSession
    base_dir: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]

    @property
    def raw_rows(self) -> DataFrame:
        return self.table("raw_statement_rows")

    @property
    def landed(self) -> DataFrame:
        return self.table("landed_statements")

    @property
    def stored_facts(self) -> DataFrame:
        return self.table("stored_facts")

    @property
    def company_list(self) -> DataFrame:
        return self.table("company_list")

    @property
    def sector_map(self) -> DataFrame:
        return self.table("sector_map")

    @property
    def ticker_aliases(self) -> DataFrame:
        return self.table("ticker_aliases")

    @property
    def core_metric_map(self) -> DataFrame:
        return self.table("core_metric_map")

    @property
    def audit_terms(self) -> DataFrame:
        return self.table("audit_terms")


def default_core_metrics(spark: SparkSession) -> DataFrame:
    """The six default core line items as a relation."""
    return spark.createDataFrame(DEFAULT_CORE_METRICS, "line_item string, metric_category string")


def default_audit_terms(spark: SparkSession) -> DataFrame:
    """The seven default lower-case audit search terms as a relation."""
    return spark.createDataFrame([(t,) for t in DEFAULT_AUDIT_TERMS], "term string")


def literal_relation(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small hand-kept mapping (company list, sector labels, aliases) as a relation."""
    return spark.createDataFrame(rows, schema)