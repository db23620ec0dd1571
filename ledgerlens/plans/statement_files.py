"""Auditing and loading the raw statement files as they lie in a folder.

Each expected file is looked for before anything is read. A fetch may leave one
out, for instance if no company delivered cash-flow statements; the others are
then loaded without it. A folder that has none of them is a mistake.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans.audit import coverage_counts, file_summary
from ledgerlens.plans.loading import load_facts_job
from ledgerlens.schemas import STATEMENT_FILES
from ledgerlens.sources.csv_files import find_statement_csv


def load_statement_folder(spark: SparkSession, folder: str, company_list: DataFrame, fact_table: str, quarantine_table: str) -> DataFrame:
    """Load the statement files in ``folder`` into the fact table; one row per expected file says what became of it.

    ``status`` is ``loaded``, or ``skipped`` for an absent file, whose counts
    are 0. The others are audited (companies, line items that all of them or
    only some report) and their rows accounted for: dropped for a missing
    amount, set aside in the quarantine table, or loaded as facts. Raises
    ``FileNotFoundError`` if no file is there.
    """
    found = {name: find_statement_csv(spark, f"{folder.rstrip('/')}/{name}") for name in STATEMENT_FILES}
    present = [rows.withColumn("source_file", F.lit(name)) for name, rows in found.items() if rows is not None]
    if not present:
        raise FileNotFoundError(f"none of {', '.join(STATEMENT_FILES)} in {folder}")
    raw = reduce(DataFrame.unionByName, present).withColumn("extracted_at", F.lit(None).cast("timestamp"))
    load = load_facts_job(raw, company_list, fact_table, quarantine_table)
    # The audit reads the rows that the load has stored, so text files are parsed once.
    files = spark.createDataFrame(
        [(name, kind, "skipped" if found[name] is None else "loaded") for name, kind in STATEMENT_FILES.items()],
        "source_file string, statement_type string, status string",
    )
    counts = ("n_rows", "n_companies", "shared_items", "partial_items", "dropped_missing", "quarantined", "loaded")
    measured = files.join(file_summary(coverage_counts(load.tagged)), "statement_type", "left").join(load.accounting, "statement_type", "left")
    return measured.select("source_file", "status", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts))
