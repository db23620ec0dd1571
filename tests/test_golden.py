"""Known answers on the small hand-written table set."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from golden import T

from ledgerlens.plans import audit, extract, loading, reports
from ledgerlens.plans.companies import build_companies

D24, D25 = dt.date(2024, 1, 1), dt.date(2025, 1, 1)


def rows(df, *order):
    return [r.asDict() for r in df.orderBy(*order).collect()] if order else [r.asDict() for r in df.collect()]


def test_load_accounting_adds_up(spark, golden):
    got = {r["statement_type"]: r for r in rows(loading.load_accounting(spark, golden))}
    assert (got["income"]["raw_rows"], got["income"]["dropped_missing"], got["income"]["loaded"]) == (16, 2, 14)
    assert (got["balance"]["raw_rows"], got["balance"]["dropped_missing"], got["balance"]["loaded"]) == (18, 3, 15)
    assert (got["cashflow"]["raw_rows"], got["cashflow"]["dropped_missing"], got["cashflow"]["loaded"]) == (4, 2, 2)
    for r in got.values():
        assert r["raw_rows"] == r["dropped_missing"] + r["quarantined"] + r["loaded"] + r["repeats"]


def test_audit_summary_counts_missing_values_as_present(spark, golden):
    got = {r["statement_type"]: r for r in rows(audit.audit_file_summary(spark, golden))}
    assert (got["income"]["n_companies"], got["income"]["shared_items"], got["income"]["partial_items"]) == (3, 2, 2)
    assert (got["balance"]["shared_items"], got["balance"]["partial_items"]) == (3, 0)
    # Free Cash Flow is held by both cash-flow companies even though one has only blanks.
    assert (got["cashflow"]["n_companies"], got["cashflow"]["shared_items"]) == (2, 1)


def test_rarest_partial_items_break_ties_by_name(spark, golden):
    got = rows(audit.rarest_partial_items(spark, golden).where("statement_type = 'income'"), "rank")
    assert [r["line_item"] for r in got] == ["Net Income Common Stockholders", "Net Interest Income"]
    assert [r["tickers"] for r in got] == [["BBBB.JK"], ["AAAA.JK"]]


def test_term_search_statuses(spark, golden):
    got = audit.core_term_search(spark, golden)
    income = {
        r["line_item"]: r
        for r in got.where("statement_type = 'income' AND term = 'net income'").collect()
    }
    assert income["Net Income"]["status"] == "ALL" and income["Net Income"]["missing_tickers"] == []
    assert income["Net Income Common Stockholders"]["missing_tickers"] == ["AAAA.JK", "CCCC.JK"]
    cash = got.where("statement_type = 'cashflow'").collect()
    assert len(cash) == 7 and {r["status"] for r in cash} == {"NOT_FOUND"}


def test_extract_rejects_empty_and_corrupt_companies(spark, golden):
    status = {r["ticker"]: r["status"] for r in extract.extract_ingest_status(spark, golden).collect()}
    assert status == {"AAAA.JK": "ok", "BBBB.JK": "ok", "CCCC.JK": "ok", "DDDD.JK": "failed", "EEEE.JK": "failed"}
    tickers = {r["ticker"] for r in extract.extract_statements(spark, golden).select("ticker").distinct().collect()}
    assert tickers == {"AAAA.JK", "BBBB.JK", "CCCC.JK"}
    assert extract.extract_statements(spark, golden).count() == 38


def test_view_keeps_every_fact(spark, golden):
    view = reports.financials(spark, golden)
    assert view.count() == 31
    flags = {r["is_core_metric"]: r["n_rows"] for r in reports.count_by_core_flag(spark, golden).collect()}
    assert flags == {True: 26, False: 5}
    assert spark.sql("SELECT count(*) FROM financials").first()[0] == 31
    sectors = {r["ticker"]: r["sector"] for r in view.select("ticker", "sector").distinct().collect()}
    assert sectors["CCCC.JK"] is None


def test_trend_and_ranking(spark, golden):
    assert reports.revenue_income_trend(spark, golden).count() == 11
    ranking = rows(reports.total_assets_ranking(spark, golden), "rank")
    assert [(r["ticker"], r["rank"], r["label"]) for r in ranking] == [
        ("AAAA.JK", 1, "1,500 T"),
        ("BBBB.JK", 2, "300 T"),
        ("CCCC.JK", 3, "46 T"),
    ]


def test_capital_structure_stacks(spark, golden):
    got = rows(reports.capital_structure(spark, golden), "rank", "line_item")
    assert len(got) == 6
    assert [float(r["stack_total"]) / T for r in got[::2]] == [1500, 300, 46]
    assert [r["rank"] for r in got] == [1, 1, 2, 2, 3, 3]


def test_profitability_margin(spark, golden):
    got = {(r["ticker"], r["period_year"]): r for r in reports.profitability_margin(spark, golden).collect()}
    assert len(got) == 6
    a24 = got[("AAAA.JK", D24)]
    assert a24["bar_value"] == Decimal(140 * T) and a24["net_margin"] == pytest.approx(0.4)
    b25 = got[("BBBB.JK", D25)]
    assert b25["revenue"] == 0 and b25["net_margin"] is None and b25["margin_label"] is None
    c24 = got[("CCCC.JK", D24)]
    assert c24["net_margin"] == pytest.approx(-6.0) and c24["margin_label"] == "-600.0%"
    c25 = got[("CCCC.JK", D25)]
    assert c25["revenue"] is None and c25["net_margin"] is None
    assert float(c25["bar_value"]) == pytest.approx(-0.2 * T)


def test_profitability_margin_ticker_selection(spark, golden):
    got = reports.profitability_margin(spark, golden, tickers=["BBBB.JK"]).select("ticker").distinct().collect()
    assert [r["ticker"] for r in got] == ["BBBB.JK"]


def test_max_selected_margin(spark, golden):
    assert reports.max_selected_margin(spark, golden).first()["max_margin"] == pytest.approx(0.45)
    empty = spark.createDataFrame([], "ticker string, period_year date")
    assert reports.max_selected_margin(spark, golden, selection=empty).first()["max_margin"] == 3.4248931904736702
    one = spark.createDataFrame([("CCCC.JK", D24)], "ticker string, period_year date")
    assert reports.max_selected_margin(spark, golden, selection=one).first()["max_margin"] == pytest.approx(-6.0)


def test_build_companies_and_display_names(spark, golden):
    companies = {r["ticker"]: r for r in build_companies(spark, golden).collect()}
    assert set(companies) == {"AAAA.JK", "BBBB.JK", "CCCC.JK"}
    assert companies["CCCC.JK"]["sector"] is None
    names = {r["ticker"]: r["display_name"] for r in reports.company_display_names(spark, golden).collect()}
    assert names["AAAA.JK"] == "Alpha" and names["BBBB.JK"] == "BBBB.JK"


def test_stored_facts_reconcile_with_raw(spark, golden):
    got = {r["statement_type"]: r for r in loading.raw_stored_reconciliation(spark, golden).collect()}
    assert sum(r["equal"] for r in got.values()) == 31
    assert sum(r["raw_only"] + r["stored_only"] + r["different"] for r in got.values()) == 0
    assert loading.append_conflicts(spark, golden).count() == 0


def test_sums_cover_every_period_end_and_statement(spark, golden, scratch):
    import datetime as dt

    from ledgerlens.schemas import FACT
    from ledgerlens.sources.tables import TABLES, FinTables

    t = FinTables(spark, golden)
    at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    extra = spark.createDataFrame(
        [
            (100, "AAAA.JK", "balance", "Total Assets", dt.date(2025, 1, 1), Decimal(10 * T), at),
            (101, "AAAA.JK", "cashflow", "Net Income", dt.date(2025, 12, 31), Decimal(6 * T), at),
        ],
        FACT,
    )
    for name in TABLES:
        df = t.table(name).unionByName(extra) if name == "stored_facts" else t.table(name)
        df.write.parquet(f"{scratch}/{name}.parquet")
    ranking = {r["ticker"]: r for r in reports.total_assets_ranking(spark, scratch).collect()}
    assert ranking["AAAA.JK"]["total_assets"] == Decimal(1510 * T) and ranking["AAAA.JK"]["label"] == "1,510 T"
    margin = {(r["ticker"], r["period_year"]): r for r in reports.profitability_margin(spark, scratch).collect()}
    assert margin[("AAAA.JK", D25)]["net_margin"] == pytest.approx(0.5)
