"""Writing jobs: validation before any write, versioned replacement, refusals."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans.companies import build_companies, build_companies_table
from ledgerlens.plans.loading import load_facts_job, write_core_metrics
from ledgerlens.plans.refresh import refresh
from ledgerlens.schemas import COMPANY, FACT
from ledgerlens.sources.tables import FinTables
from ledgerlens.sources.versioned import commit_version, create_table, latest_version, read_latest


def test_versions_replace_without_deleting(spark, scratch):
    root = f"{scratch}/table"
    assert latest_version(spark, root) is None
    create_table(spark, root, COMPANY)
    assert read_latest(spark, root).count() == 0
    first, n1 = commit_version(spark.createDataFrame([("A.JK", "A", None)], COMPANY), root)
    second, n2 = commit_version(spark.createDataFrame([("B.JK", "B", "Energy"), ("C.JK", "C", None)], COMPANY), root)
    assert (n1, n2) == (1, 2) and second > first
    assert sorted(r["ticker"] for r in read_latest(spark, root).collect()) == ["B.JK", "C.JK"]
    assert spark.read.parquet(f"{root}/version-{first}").count() == 1


def test_fact_load_writes_once_and_rejects_a_repeat(spark, golden, scratch):
    t = FinTables(spark, golden)
    empty = spark.createDataFrame([], FACT)
    run = load_facts_job(t.raw_rows, t.company_list, f"{scratch}/facts", f"{scratch}/quarantine", stored=empty)
    facts = read_latest(spark, f"{scratch}/facts")
    assert facts.count() == 31 and facts.select("id").distinct().count() == 31
    assert run.accounting.agg(F.sum("loaded")).first()[0] == 31
    with pytest.raises(ValueError):
        load_facts_job(t.raw_rows, t.company_list, f"{scratch}/facts", f"{scratch}/quarantine", stored=facts)
    assert read_latest(spark, f"{scratch}/facts").count() == 31


def test_company_table_refused_when_a_ticker_has_two_names(spark, golden, scratch):
    t = FinTables(spark, golden)
    ok = build_companies_table(t.raw_rows, t.sector_map, f"{scratch}/companies")
    assert ok.written and read_latest(spark, f"{scratch}/companies").count() == 3
    renamed = t.raw_rows.limit(1).withColumn("company_name", F.lit("Alpha Bank Tbk")).withColumn("ticker", F.lit("AAAA.JK"))
    clash = build_companies_table(t.raw_rows.unionByName(renamed), t.sector_map, f"{scratch}/other")
    assert not clash.written and [r["ticker"] for r in clash.clashes.collect()] == ["AAAA.JK"]
    assert latest_version(spark, f"{scratch}/other") is None


def test_core_metrics_validated_before_write(spark, golden, scratch):
    t = FinTables(spark, golden)
    write_core_metrics(t.core_metric_map, f"{scratch}/core")
    assert read_latest(spark, f"{scratch}/core").count() == 6
    doubled = t.core_metric_map.unionByName(t.core_metric_map.limit(1))
    with pytest.raises(ValueError):
        write_core_metrics(doubled, f"{scratch}/core_bad")
    assert latest_version(spark, f"{scratch}/core_bad") is None


def test_refresh_runs_every_step(spark, golden, scratch):
    steps = {r["step"]: r["n_rows"] for r in refresh(spark, golden, f"{scratch}/run").collect()}
    assert steps["extract"] == 38 and steps["view_snapshot"] == 31
    assert steps["profitability_margin"] == 6 and steps["total_assets_ranking"] == 3


def test_every_job_is_listed_and_tables_register_for_sql(spark, golden):
    from ledgerlens.jobs import available_jobs, register_tables

    jobs = available_jobs()
    assert {"load_facts", "restatement_impact", "refresh_all", "stream_raw_dedup"} <= set(jobs)
    assert all(callable(job) and job.__doc__ for job in jobs.values())
    names = register_tables(spark, golden)
    assert "financials" in names
    got = spark.sql("SELECT is_core_metric, count(*) AS n FROM financials GROUP BY 1").collect()
    assert {r["is_core_metric"]: r["n"] for r in got} == {True: 26, False: 5}


def test_built_in_lookups_equal_the_shipped_tables(spark):
    from helpers import data

    from ledgerlens.sources.tables import default_audit_terms, default_core_metrics

    t = FinTables(spark, data("sf0.01"))
    assert sorted(default_core_metrics(spark).collect()) == sorted(t.core_metric_map.collect())
    assert sorted(default_audit_terms(spark).collect()) == sorted(t.audit_terms.collect())


def test_stored_key_rules_find_each_violation(spark, golden):
    import datetime as dt
    from decimal import Decimal

    from ledgerlens.plans.checks import stored_key_violations

    t = FinTables(spark, golden)
    at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up bad rows: a repeated fact (same id and key), an unknown company, a NULL label.
    extra = spark.createDataFrame(
        [
            (1, "AAAA.JK", "income", "Total Revenue", dt.date(2024, 12, 31), Decimal("1.000000"), at),
            (900, "ZZZZ.JK", "income", "Total Revenue", dt.date(2024, 12, 31), Decimal("1.000000"), at),
            (901, "AAAA.JK", "income", None, dt.date(2024, 12, 31), Decimal("1.000000"), at),
        ],
        FACT,
    )
    got = {(r["rule"], r["key"]): r["n_rows"] for r in stored_key_violations(t.stored_facts.unionByName(extra), t.company_list).collect()}
    assert got == {
        ("duplicate_id", "1"): 2,
        ("duplicate_key", "AAAA.JK|income|Total Revenue|2024-12-31"): 2,
        ("orphan", "ZZZZ.JK"): 1,
        ("null_required", "line_item"): 1,
    }
    assert stored_key_violations(t.stored_facts, t.company_list).count() == 0


def test_command_line_runner_writes_a_version(spark, golden, scratch, capsys):
    from ledgerlens.__main__ import main

    assert main(["--list"]) == 0
    assert "profitability_margin" in capsys.readouterr().out.split()
    assert main(["total_assets_ranking", golden, "--out", f"{scratch}/ranking"]) == 0
    assert sorted(r["ticker"] for r in read_latest(spark, f"{scratch}/ranking").collect()) == ["AAAA.JK", "BBBB.JK", "CCCC.JK"]


def test_two_fact_loads_keep_both_batches(spark, golden, scratch):
    t = FinTables(spark, golden)
    first, second = t.raw_rows.where("ticker = 'AAAA.JK'"), t.raw_rows.where("ticker != 'AAAA.JK'")
    for batch in (first, second):
        load_facts_job(batch, t.company_list, f"{scratch}/facts", f"{scratch}/quarantine")
    facts = read_latest(spark, f"{scratch}/facts")
    assert facts.count() == 31 and facts.select("id").distinct().count() == 31
    assert facts.select("ticker").distinct().count() == 3


def test_writing_jobs_leave_what_they_return(spark, golden, scratch):
    from ledgerlens.plans import exports, extract, loading, merging

    written = {
        "facts": loading.load_facts(spark, golden, f"{scratch}/load"),
        "quarantine": loading.quarantine_bad_rows(spark, golden, f"{scratch}/bad"),
        "companies": build_companies(spark, golden, f"{scratch}/companies"),
        "core_metrics": loading.load_core_metrics(spark, golden, f"{scratch}/core"),
    }
    for (table, rows), root in zip(written.items(), ("load", "bad", "companies", "core")):
        assert read_latest(spark, f"{scratch}/{root}/{table}").count() == rows.count()
    merged = merging.restatement_merge(spark, golden, f"{scratch}/merge")
    table = read_latest(spark, f"{scratch}/merge/facts")
    assert table.columns == FACT.names and table.count() == merged.count() and table.where("loaded_at IS NULL").count() == 0
    for _ in range(2):  # a second run on the same root continues or replaces the first
        merging.incremental_fact_append(spark, golden, f"{scratch}/append")
        extract.extract_statements(spark, golden, f"{scratch}/extract")
        assert exports.view_snapshot(spark, golden, f"{scratch}/view").first()[0] == read_latest(spark, f"{scratch}/view").count()


def test_amounts_beyond_the_fact_type_are_quarantined(spark, golden):
    from ledgerlens.plans.loading import quarantined_rows, raw_facts

    t = FinTables(spark, golden)
    huge = t.raw_rows.where("line_item = 'Total Assets'").withColumn("value", F.lit(1e23))
    assert {r["reason"] for r in quarantined_rows(huge, t.company_list).collect()} == {"amount_too_large"}
    assert raw_facts(huge, t.company_list).count() == 0


def test_terms_match_labels_that_grow_in_lower_case(spark):
    from ledgerlens.plans.audit import term_matches

    items = spark.createDataFrame([("income", "İİ total revenue"), ("income", "Total"), ("income", "x")], "statement_type string, line_item string")
    terms = spark.createDataFrame([("total revenue",), ("total",)], "term string")
    got = {(r["line_item"], r["term"]) for r in term_matches(items, terms).collect()}
    assert got == {("İİ total revenue", "total revenue"), ("İİ total revenue", "total"), ("Total", "total")}


def test_lists_of_missing_companies_are_dealt_to_several_tasks(spark, scratch, monkeypatch):
    from ledgerlens.plans import audit
    from ledgerlens.schemas import RAW_ROW

    rows = [(f"Net Income {i}", "2024-12-31", 1.0, f"T{i}.JK", f"T{i}", "cashflow_raw.csv", None) for i in range(30)]
    spark.createDataFrame(rows, RAW_ROW).write.parquet(f"{scratch}/raw_statement_rows.parquet")
    spark.createDataFrame([("net income",)], "term string").write.parquet(f"{scratch}/audit_terms.parquet")
    monkeypatch.setattr(audit, "LISTED_PER_TASK", 100)
    found = audit.core_term_search(spark, scratch)
    used = found.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in used) == 30 and len(used) > 4
    companies = sorted(r[3] for r in rows)
    assert {r.line_item: r.missing_tickers for r in found.collect()} == {r[0]: [c for c in companies if c != r[3]] for r in rows}
