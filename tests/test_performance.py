"""Track records, trailing years, cash flows and mixed periods, worked out by hand on made-up facts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlens.plans import performance, reports
from ledgerlens.schemas import DEFAULT_CORE_METRICS, FACT

AT = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture
def tables(spark, scratch):
    """Writes annual and quarterly facts, given as (ticker, type, item, period, value)."""

    def write(annual, quarterly=()):
        for name, facts in (("stored_facts", annual), ("quarterly_facts", quarterly)):
            rows = [
                (i, t, s, item, dt.date.fromisoformat(p), None if v is None else Decimal(v), AT)
                for i, (t, s, item, p, v) in enumerate(facts)
            ]
            spark.createDataFrame(rows, FACT).write.parquet(f"{scratch}/{name}.parquet")
        companies = [("A", "Alpha"), ("B", "Beta"), ("C", "Gamma")]
        spark.createDataFrame(companies, "ticker string, company_name string").write.parquet(f"{scratch}/company_list.parquet")
        core = spark.createDataFrame(DEFAULT_CORE_METRICS, "line_item string, metric_category string")
        core.write.parquet(f"{scratch}/core_metric_map.parquet")
        return scratch

    return write


def yearly(ticker, first, revenues, incomes):
    for i, (revenue, income) in enumerate(zip(revenues, incomes)):
        for item, value in (("Total Revenue", revenue), ("Net Income", income)):
            if value is not None:
                yield ticker, "income", item, f"{first + i}-12-31", value


def test_track_records_and_loss_runs(spark, tables):
    folder = tables(
        [
            *yearly("A", 2022, [100, 110, 120, 130], [10, 11, 6, 13]),
            *yearly("B", 2021, [500, 100, 90, None, 200], [-1, -10, -9, 5, 20]),
            *yearly("C", 2019, [10, 10], [1, 1]),
            *yearly("X", 2022, [1, 2, 3, 4], [1, 1, 1, 1]),
        ]
    )
    got = {r.ticker: tuple(r)[1:] for r in performance.company_track_record(spark, folder).collect()}
    assert got == {"A": (True, True, 4, 0.05, 2024, 0.1), "B": (False, False, 3, -0.1, 2022, 0.1)}
    runs = {r[0]: list(r)[1:] for r in reports.consecutive_loss_years(spark, folder).collect()}
    assert list(runs) == ["B"] and {3, 2021, 2023} <= set(runs["B"])


def test_trailing_years_need_four_quarters_in_a_row(spark, tables):
    ends = ["2023-12-31", "2024-03-31", "2024-06-30", "2024-09-30", "2024-12-31", "2025-06-30"]
    quarterly = [("A", "income", "Total Revenue", p, 100 + i) for i, p in enumerate(ends)]
    quarterly += [("A", "income", "Net Income", p, 10) for p in ends[1:5]]
    quarterly += [("A", "balance", "Total Assets", "2024-12-31", 900), ("A", "income", "Net Income", "2025-09-30", None)]
    got = {r.quarter_end.isoformat(): tuple(r)[2:] for r in performance.trailing_year_metrics(spark, tables([], quarterly)).collect()}
    assert got == {
        "2023-12-31": (None, None, None, None),
        "2024-03-31": (None, None, None, None),
        "2024-06-30": (None, None, None, None),
        "2024-09-30": (406, None, None, None),
        "2024-12-31": (410, 40, pytest.approx(40 / 410), 900),
        "2025-06-30": (None, None, None, None),
    }


def test_cash_flows_against_profit(spark, tables):
    flow = "cashflow"
    folder = tables(
        [
            *yearly("A", 2023, [200, 0], [50, 0]),
            ("A", flow, "Operating Cash Flow", "2023-12-31", 75),
            ("A", flow, "Free Cash Flow", "2023-12-31", -20),
            ("A", flow, "Capital Expenditure", "2024-12-31", -5),
            ("A", flow, "Free Cash Flow", "2024-12-31", 5),
            ("A", "income", "Operating Cash Flow", "2023-12-31", 1),
            ("X", flow, "Free Cash Flow", "2023-12-31", 1),
        ]
    )
    got = {(r.ticker, r.period_year.year): tuple(r)[2:] for r in performance.cash_flow_report(spark, folder).collect()}
    assert got == {("A", 2023): (75, None, -20, 1.5, -0.1), ("A", 2024): (None, -5, 5, None, None)}


def test_mixed_period_lengths(spark, tables):
    annual = [("A", "income", "x", p, None) for p in ("2022-12-31", "2023-12-30", "2024-12-31")]
    annual += [("B", "income", "x", p, 1) for p in ("2023-12-31", "2024-12-31")]
    quarterly = [("A", "income", item, p, 1) for p in ("2025-03-31", "2025-06-30") for item in "xy"]
    quarterly += [("B", "balance", "x", "2025-03-31", 1)]
    got = [tuple(r) for r in performance.quarter_period_check(spark, tables(annual, quarterly)).collect()]
    assert got == [("A", "income", 2, 2, dt.date(2025, 3, 31), [2025])]
