"""The whole refresh in order: extract, dimensions, fact load, view and reports.

1. Extract the landed statements of configured companies into one raw CSV
   dataset per statement type, with a status per company.
2. Build the company dimension from the extracted rows (written only when
   no ticker has two names) and validate and write the core metrics.
3. Load the extracted rows as facts: rows breaking a rule are quarantined,
   restated figures replace stored ones and new facts get fresh ids.
4. Write the refreshed table set, snapshot the serving view and compute the
   four dashboard reports over it.

Every step writes below one run folder; each output is written once, so a
rerun uses a new folder and never touches an earlier run's files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.view import financials_view
from ledgerlens.plans import reports
from ledgerlens.plans.extract import extract_job
from ledgerlens.plans.companies import build_companies_table
from ledgerlens.plans.loading import quarantined_rows, write_core_metrics
from ledgerlens.plans.merging import merge_restatements
from ledgerlens.session import work_dir
from ledgerlens.sources.csv_files import RAW_CSV_WITH_FILE, read_raw_csv
from ledgerlens.sources.tables import FinTables, table_path
from ledgerlens.sources.versioned import commit_version, version_path


def _write_table(df: DataFrame, base_dir: str, name: str) -> int:
    observation = Observation(f"rows-{name}")
    df.observe(observation, F.count(F.lit(1)).alias("n")).write.mode("errorifexists").parquet(
        table_path(base_dir, name)
    )
    return int(observation.get.get("n", 0))


def refresh(spark: SparkSession, base_dir: str, run_root: str) -> DataFrame:
    """Run every step for the tables under ``base_dir``; return (step, output, rows)."""
    t = FinTables(spark, base_dir)
    steps: list[tuple[str, str, int]] = []

    extracted = extract_job(t.landed, t.company_list, f"{run_root}/raw_csv", f"{run_root}/extract_status")
    if extracted.csv_version is None:
        raw = spark.createDataFrame([], RAW_CSV_WITH_FILE)
    else:
        raw = read_raw_csv(spark, version_path(f"{run_root}/raw_csv", extracted.csv_version, "source_file"))
    raw = raw.withColumn("extracted_at", F.lit(None).cast("timestamp"))
    steps.append(("extract", f"{run_root}/raw_csv", raw.count()))

    companies = build_companies_table(raw, t.sector_map, f"{run_root}/companies")
    steps.append(("companies", companies.path or "not written: ticker name clashes", companies.companies.count()))
    write_core_metrics(t.core_metric_map, f"{run_root}/core_metrics")
    steps.append(("core_metrics", f"{run_root}/core_metrics", t.core_metric_map.count()))

    quarantine_version, n_quarantined = commit_version(quarantined_rows(raw, t.company_list), f"{run_root}/quarantine")
    steps.append(("quarantine", f"{run_root}/quarantine", n_quarantined))
    # A later fetch restates earlier figures, so the merge replaces them and adds new keys.
    merged = merge_restatements(raw.withColumn("extracted_at", F.current_timestamp()), t.company_list, t.stored_facts)
    changes = {r["origin"]: r["n"] for r in merged.groupBy("origin").agg(F.count("*").alias("n")).collect()}
    steps.append(("facts_added", "new keys", changes.get("new", 0)))
    steps.append(("facts_restated", "changed values", changes.get("updated", 0)))
    tables = f"{run_root}/tables"
    facts = merged.withColumn("loaded_at", F.coalesce("loaded_at", F.current_timestamp())).select(t.stored_facts.columns)
    steps.append(("stored_facts", tables, _write_table(facts, tables, "stored_facts")))
    for name in ("company_list", "sector_map", "core_metric_map", "ticker_aliases"):
        _write_table(t.table(name), tables, name)

    refreshed = FinTables(spark, tables)
    view = financials_view(
        refreshed.stored_facts, refreshed.company_list, refreshed.sector_map, refreshed.core_metric_map
    )
    _, n_view = commit_version(view, f"{run_root}/view_snapshot")
    steps.append(("view_snapshot", f"{run_root}/view_snapshot", n_view))
    for name, report in (
        ("revenue_income_trend", reports.revenue_income_trend),
        ("total_assets_ranking", reports.total_assets_ranking),
        ("capital_structure", reports.capital_structure),
        ("profitability_margin", reports.profitability_margin),
    ):
        _, n = commit_version(report(spark, tables), f"{run_root}/reports/{name}")
        steps.append((name, f"{run_root}/reports/{name}", n))
    return spark.createDataFrame(
        [(i + 1, s, o, n) for i, (s, o, n) in enumerate(steps)], "step_no int, step string, output string, n_rows bigint"
    )


def refresh_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the whole refresh into a fresh run folder and report each step's rows."""
    return refresh(spark, base_dir, work_dir(spark, "refresh_all"))


# Jobs of this module that take (spark, tables folder) and return a DataFrame.
JOBS = (
    "refresh_all",
)
