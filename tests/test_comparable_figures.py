"""Standard labels, kept companies, annual figures from quarters, year spans and sector sizes on made-up statements."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from statistics import median

import pytest

from ledgerlens.plans import annual, extract, labels, quality, sectors
from ledgerlens.schemas import DEFAULT_CORE_METRICS, FACT, LANDED_LINE, RAW_ROW
from ledgerlens.sources.facts import read_facts
from ledgerlens.sources.versioned import read_latest

AT = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
SECTORS = {"A": "Banks", "B": "Banks", "C": "Food", "D": "Food", "E": "Food", "F": None}


def facts(rows):
    return [(i, t, s, item, dt.date.fromisoformat(p), None if v is None else Decimal(v), AT) for i, (t, s, item, p, v) in enumerate(rows)]


@pytest.fixture
def tables(spark, scratch):
    """Writes a table set: facts as (ticker, type, item, period, value), raw rows as (item, period, value, ticker)."""

    def write(stored=(), quarterly=(), raw=(), landed=()):
        income = "income_statement_raw.csv"
        frames = {
            "stored_facts": (facts(stored), FACT),
            "quarterly_facts": (facts(quarterly), FACT),
            "raw_statement_rows": ([(*r, f"old {r[3]}", income, AT) for r in raw], RAW_ROW),
            "landed_statements": ([(i, *line, AT) for i, line in enumerate(landed)], LANDED_LINE),
            "company_list": ([(t, f"Company {t}") for t in SECTORS], "ticker string, company_name string"),
            "sector_map": ([(t, s) for t, s in SECTORS.items() if s], "ticker string, sector string"),
            "core_metric_map": (DEFAULT_CORE_METRICS, "line_item string, metric_category string"),
        }
        for name, (rows, schema) in frames.items():
            if name == "quarterly_facts":
                spark.createDataFrame(rows, schema).withColumnRenamed("loaded_at", "fetched_at").write.parquet(f"{scratch}/{name}.parquet")
            else:
                spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
        return scratch

    return write


def test_labels_become_standard_before_the_rules_apply(spark, tables, scratch):
    stored = [("A", "income", "Total Revenue", f"{y}-12-31", y) for y in (2021, 2022)] + [("B", "income", "Net Income", "2021-12-31", 7)]
    raw = [("Pendapatan", f"{y}-12-31", float(y), "A") for y in (2021, 2022, 2023)]
    raw += [("total  revenue", "2023-12-31", 2023.0, "A"), ("TOTAL REVENUE", "2021-12-31", 5.0, "A")]
    raw += [("Laba", "2021-12-31", 7.0, "B"), (None, "2021-12-31", 1.0, "B"), ("Laba", "2022-12-31", None, "B")]
    got = labels.standardize_line_items(spark, tables(stored, raw=raw), scratch + "/out").collect()
    assert {(r.ticker, r.line_item, r.period.year): (r.value, r.metric_category, r.raw_labels) for r in got} == {
        ("A", "Total Revenue", 2022): (2022, "revenue", ["Pendapatan"]),
        ("A", "Total Revenue", 2023): (2023, "revenue", ["Pendapatan", "total  revenue"]),
        ("B", "Laba", 2021): (7, None, ["Laba"]),  # one equal figure may be chance
    }
    aside = read_latest(spark, scratch + "/out/quarantine").collect()
    assert sorted((r.reason, r.raw_label or "", r.line_item or "") for r in aside) == [
        ("key_conflict", "Pendapatan", "Total Revenue"),
        ("key_conflict", "TOTAL REVENUE", "Total Revenue"),
        ("null_required", "", ""),
    ]
    assert read_facts(spark, scratch + "/out/facts").select("id").distinct().count() == len(got)


def test_companies_without_a_new_fetch_keep_their_rows(spark, tables, scratch):
    cell = [("2025-12-31", 1.0)]
    landed = [("A", "income", "x", cell, None), ("B", "income", "x", cell, None), ("B", "income", None, None, "{"), ("Z", "income", "x", cell, None)]
    raw = [("y", "bad", None, t) for t in "ABBCZ"]
    got = extract.refresh_raw_statements(spark, tables(raw=raw, landed=landed), scratch + "/out").collect()
    assert sorted((r.ticker, r.line_item, r.fetch, r.company_name) for r in got) == [
        ("A", "x", "new", "Company A"),
        *[("B", "y", "previous", "Company B")] * 2,
        ("C", "y", "previous", "Company C"),
    ]
    assert {(r.ticker, r.n_rows) for r in read_latest(spark, scratch + "/out/kept_companies").collect()} == {("B", 2), ("C", 1)}


def test_quarters_fill_missing_years_once(spark, tables, scratch):
    # A's year ends in June, B's in December, as B has no stored fact.
    stored = [("A", "income", "Total Revenue", "2023-06-30", 1), ("A", "income", "Net Income", "2024-12-31", None), ("A", "income", "x", "2025-06-30", 1)]
    ends = ["2023-09-30", "2023-12-31", "2024-03-31", "2024-06-30"]
    quarterly = [(t, "income", item, p, 10) for t in "AB" for item in ("Total Revenue", "Net Income", "x") for p in ends]
    quarterly += [("A", "income", "Total Revenue", "2024-06-30", 15), ("B", "balance", "Total Assets", "2023-12-31", 99), ("B", "balance", "Total Assets", "2024-03-31", 98)]
    folder = tables(stored, quarterly)
    got = annual.annual_facts_from_quarters(spark, folder, scratch + "/out").collect()
    assert sorted((r.ticker, r.line_item, r.period.isoformat(), r.value) for r in got) == [
        ("A", "Total Revenue", "2024-06-30", 45),
        ("B", "Total Assets", "2023-12-31", 99),
    ]
    assert annual.annual_facts_from_quarters(spark, folder, scratch + "/out").count() == 0
    assert {r.id for r in read_facts(spark, scratch + "/out/facts").collect()} == {3, 4}


def test_spans_do_not_bridge_gaps(spark, tables):
    years = {"A": (2020, 2021, 2023), "C": (2021, 2022, 2023), "F": (2021,), "Z": (2020,)}
    stored = [(t, "any", item, f"{y}-12-31", 1) for t, ys in years.items() for y in ys for item, _ in DEFAULT_CORE_METRICS]
    stored += [("B", "any", item, "2020-12-31", None if item == "Net Income" else 1) for item, _ in DEFAULT_CORE_METRICS]
    got = {(r.first_year, r.last_year): (r.n_companies, r.n_sectors) for r in quality.comparable_year_spans(spark, tables(stored)).collect()}
    assert got == {
        (2020, 2020): (1, 1),
        (2020, 2021): (1, 1),
        (2021, 2021): (3, 2),
        (2021, 2022): (1, 1),
        (2021, 2023): (1, 1),
        (2022, 2022): (1, 1),
        (2022, 2023): (1, 1),
        (2023, 2023): (2, 2),
    }


def test_sector_medians_equal_sorted_lists(spark, tables):
    amounts = {2020: {"A": 5, "B": 5, "C": 5, "D": 1, "E": 9, "F": 100}, 2021: {"A": 4, "B": 8}, 2022: {"A": 3, "C": 0, "D": 0}}
    stored = [(t, "balance", "Total Assets", f"{y}-12-31", v) for y, of in amounts.items() for t, v in of.items()]
    got = {(r.sector, r.year): tuple(r)[2:] for r in sectors.sector_size_multiples(spark, tables(stored)).collect()}
    expected = {}
    for year, of in amounts.items():
        for sector in {SECTORS[t] for t in of} - {None}:
            own = [v for t, v in of.items() if SECTORS[t] == sector]
            rest = [v for t, v in of.items() if SECTORS[t] not in (sector, None)]
            other = median(rest) if rest else None
            expected[sector, year] = (len(own), median(own), other, median(own) / other if other else None)
    assert got == expected
