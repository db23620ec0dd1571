"""Tables that later fetches add to: facts, companies and quarantined rows, and the folder of statement files."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import quality
from ledgerlens.plans.companies import add_companies, build_companies_table
from ledgerlens.plans.loading import load_facts_job
from ledgerlens.plans.statement_files import load_statement_folder
from ledgerlens.schemas import FACT, RAW_ROW
from ledgerlens.sources.csv_files import CSV_WRITE_OPTIONS
from ledgerlens.sources.facts import company_part, largest_id, read_facts, write_facts
from ledgerlens.sources.versioned import commit_version, read_latest

INCOME, BALANCE, CASH = "income_statement_raw.csv", "balance_sheet_raw.csv", "cashflow_raw.csv"


@pytest.fixture
def raw(spark):
    """Builds raw rows, made up for these tests, from (line_item, period, value, ticker, file)."""
    return lambda *rows: spark.createDataFrame([(i, p, v, t, f"{t} Tbk", f, None) for i, p, v, t, f in rows], RAW_ROW)


@pytest.fixture
def sectors(spark):
    return spark.createDataFrame([("A.JK", "Energy")], "ticker string, sector string")


@pytest.fixture
def configured(spark):
    return spark.createDataFrame([("A.JK", "A"), ("B.JK", "B")], "ticker string, company_name string")


def test_second_batch_extends_facts_quarantine_and_companies(spark, raw, sectors, configured, scratch):
    tables = f"{scratch}/facts", f"{scratch}/quarantine"
    first = raw(("Net Income", "2024-12-31", 1.0, "A.JK", INCOME), ("Net Income", "bad", 1.0, "A.JK", INCOME))
    second = raw(("Net Income", "2024-12-31", 2.0, "B.JK", INCOME), ("Net Income", "2024-12-31", 2.0, "C.JK", INCOME))
    for batch in (first, second):
        load_facts_job(batch, configured, *tables)
        assert build_companies_table(batch, sectors, f"{scratch}/companies").written
    facts = read_facts(spark, tables[0]).collect()
    assert sorted((f.ticker, f.value) for f in facts) == [("A.JK", 1), ("B.JK", 2)] and len({f.id for f in facts}) == 2
    assert {r.reason for r in read_latest(spark, tables[1]).collect()} == {"bad_period", "unknown_ticker"}
    assert {r.ticker for r in read_latest(spark, f"{scratch}/companies").collect()} == {"A.JK", "B.JK", "C.JK"}
    with pytest.raises(ValueError):
        load_facts_job(first, configured, *tables)

    renamed = build_companies_table(first.withColumn("company_name", F.lit("New Name")), sectors, f"{scratch}/companies")
    assert [tuple(r) for r in renamed.renamed.collect()] == [("A.JK", "A.JK Tbk", "New Name")]
    assert {r.company_name for r in read_latest(spark, f"{scratch}/companies").collect()} == {"A.JK Tbk", "B.JK Tbk", "C.JK Tbk"}


def test_repeated_and_ambiguous_fetches_of_companies(spark, raw, scratch):
    table = f"{scratch}/companies"
    commit_version(spark.createDataFrame([("A.JK", "A", 0)], "ticker string, company_name string, first_load int"), table)
    row = ("Net Income", "2024-12-31", 1.0)
    two_names = raw((*row, "B.JK", INCOME)).unionByName(raw((*row, "B.JK", INCOME)).withColumn("company_name", F.lit("other")))
    assert add_companies(two_names.unionByName(raw((*row, "A.JK", INCOME))), table, 1) == 1
    assert add_companies(raw((*row, "B.JK", INCOME), (*row, "C.JK", CASH)), table, 2) == 1
    assert add_companies(two_names, table, 3) == 0
    assert {tuple(r) for r in read_latest(spark, table).collect()} == {("A.JK", "A", 0), ("B.JK", None, 1), ("C.JK", "C.JK Tbk", 2)}


def test_a_batch_reads_the_parts_of_its_companies_only(spark, scratch):
    when = dt.datetime(2025, 1, 1)
    rows = [(i, f"T{i % 50}.JK", "income", f"Item {i // 50}", dt.date(2024, 12, 31), Decimal(i), when) for i in range(500)]
    facts = spark.createDataFrame(rows, FACT)
    write_facts(facts.where("id < 400"), f"{scratch}/facts")
    write_facts(facts.where("id >= 400"), f"{scratch}/facts", append=True)
    write_facts(facts.where("false"), f"{scratch}/facts", append=True)
    assert sorted(read_facts(spark, f"{scratch}/facts").collect()) == sorted(facts.collect())
    assert largest_id(spark, f"{scratch}/facts") == 499

    batch = facts.where("ticker = 'T7.JK'")
    part = batch.select(company_part()).first()[0]
    found = read_facts(spark, f"{scratch}/facts", of=batch)
    assert set(batch.collect()) <= set(found.collect()) == set(facts.where(company_part() == part).collect())
    plan = found._jdf.queryExecution().toString()
    assert f"PartitionFilters: [(isnull(company_part" in plan
    files = found.select(F.input_file_name()).distinct().collect()
    assert files and all(f"company_part={part}/" in f[0] for f in files)


def test_empty_fact_table_can_be_read(spark, scratch):
    write_facts(spark.createDataFrame([], FACT), f"{scratch}/facts")
    assert read_facts(spark, f"{scratch}/facts").collect() == [] and largest_id(spark, f"{scratch}/facts") == 0


def test_statement_files_are_loaded_without_an_absent_one(spark, configured, scratch):
    def write(name, *rows):
        columns = "line_item string, period string, value double, ticker string, company_name string"
        spark.createDataFrame(rows, columns).write.options(**CSV_WRITE_OPTIONS).csv(f"{scratch}/files/{name}")

    tables = f"{scratch}/facts", f"{scratch}/quarantine"
    with pytest.raises(FileNotFoundError, match=f"{INCOME}.*{BALANCE}.*{CASH}"):
        load_statement_folder(spark, f"{scratch}/files", configured, *tables)
    day = "2024-12-31"
    write(INCOME, ("Net Income", day, 1.0, "A.JK", "A"), ("Net Income", day, 2.0, "B.JK", "B"), ("Sales", day, None, "A.JK", "A"), ("", "bad", 1.0, "A.JK", "A"))
    write(CASH)
    result = {r.source_file: tuple(r)[1:] for r in load_statement_folder(spark, f"{scratch}/files", configured, *tables).collect()}
    assert result == {INCOME: ("loaded", 4, 2, 1, 2, 1, 1, 2), BALANCE: ("skipped", *[0] * 7), CASH: ("loaded", *[0] * 7)}
    assert {f.ticker: f.value for f in read_facts(spark, tables[0]).collect()} == {"A.JK": 1, "B.JK": 2}


def test_restated_values_are_counted_in_one_pass(spark, raw, scratch):
    """Raw rows are read once for the history, and one exchange by fact key finds the restated keys of the summary."""
    day = "2024-12-31"
    rows = [("Cash", day, v, "A.JK", BALANCE) for v in (1.0, 2.0, 2.0)] + [("Debt", day, v, "A.JK", BALANCE) for v in (0.0, -0.0, None)]
    raw(*rows).write.parquet(f"{scratch}/raw_statement_rows.parquet")
    history, summary = quality.restated_value_history(spark, scratch), quality.raw_quality_summary(spark, scratch)
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in (history, summary)]
    assert sorted((r.line_item, r.value, r.n_rows, r.n_values) for r in history.collect()) == [("Cash", 1.0, 1, 2), ("Cash", 2.0, 2, 2)]
    assert [r.restated_keys for r in summary.collect()] == [1]
    assert plans[0].count("FileScan parquet") == 1
    exchanges = re.findall(r"hashpartitioning\(source_file#\d+, ticker#\d+, line_item#\d+, period#\d+, (\w+)", plans[1])
    assert len(exchanges) == 1 and exchanges[0] != "value"
