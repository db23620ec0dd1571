"""The fact table on disk: folders by part of the companies and statement type, each sorted by line item and period.

A company's facts lie in one part, so a batch of new facts is compared with
the parts of its own companies only. Within a folder, files and row groups
cover narrow ranges of line items, so a report on one line item skips the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from ledgerlens.schemas import FACT, FACT_KEY
from ledgerlens.sources.versioned import commit_version, current_versions, read_latest, version_log

#: Parts of the companies. More would make small files of small batches.
PARTS = 32
LAYOUT = ["company_part", "statement_type"]


def company_part() -> Column:
    return F.pmod(F.xxhash64("ticker"), F.lit(PARTS)).cast("int")


def write_facts(facts: DataFrame, table: str, append: bool = False) -> str:
    """Write facts with ids as a new version of ``table``, or as an addition to it; return the version.

    Rows are dealt out by ranges, so a company with a tenth of all facts fills several files.
    """
    order = [*LAYOUT, "line_item", "period", "ticker"]
    placed = facts.select([f.name for f in FACT.fields]).withColumn("company_part", company_part())
    ordered = placed.repartitionByRange(*order).sortWithinPartitions(*order)
    version, _ = commit_version(ordered, table, partition_by=LAYOUT, append=append, top="id", hidden="company_part")
    return version


def read_facts(spark: SparkSession, table: str, of: DataFrame | None = None) -> DataFrame:
    """The facts in ``table``; with ``of``, only the parts that hold the companies of that batch."""
    facts = read_latest(spark, table, schema=StructType([*FACT.fields]).add("company_part", IntegerType()), hidden="company_part")
    if of is not None:
        parts = [r[0] for r in of.select(company_part()).distinct().collect()]  # at most PARTS numbers
        # Versions written without parts are read whole.
        facts = facts.where(F.col("company_part").isNull() | F.col("company_part").isin(parts))
    return facts.select([f.name for f in FACT.fields])


def largest_id(spark: SparkSession, table: str) -> int:
    """The largest id in ``table``, from the log; 0 if it has no facts. Versions whose log lacks it are read."""
    if version_log(spark, table) is None:
        return 0
    versions = current_versions(spark, table)
    if any(v.n_rows and v.top is None for v in versions):
        return read_latest(spark, table).agg(F.max("id")).first()[0]
    return max((v.top for v in versions if v.n_rows), default=0)
