"""A small hand-written table set with known answers.

Five invented companies (amounts in trillions, times 10^12):

* AAAA.JK: a bank with a sector-specific item and a missing 2025 cell
* BBBB.JK: a name needing CSV quoting, zero 2025 revenue, an all-missing item
* CCCC.JK: losses, missing 2025 revenue, no cash-flow statement
* DDDD.JK: all statements empty, so its extract fails
* EEEE.JK: sound income lines plus one corrupt line, so it fails whole
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import SparkSession

from ledgerlens.schemas import DEFAULT_AUDIT_TERMS, DEFAULT_CORE_METRICS, FACT, LANDED_LINE, RAW_ROW

NAN = math.nan
T = 10**12
P24, P25 = "2024-12-31", "2025-12-31"

COMPANIES = [
    ("AAAA.JK", "Alpha Bank"),
    ("BBBB.JK", 'Beta "B", Tbk'),
    ("CCCC.JK", "Gamma Tech"),
    ("DDDD.JK", "Delta Foods"),
    ("EEEE.JK", "Echo Mining"),
]
SECTORS = [("AAAA.JK", "Banking"), ("BBBB.JK", "Telecommunications")]
ALIASES = [("AAAA.JK", "Alpha")]

# (ticker, statement_type, line_item, value 2024, value 2025) in trillions.
WIDE = [
    ("AAAA.JK", "income", "Total Revenue", 100, 120),
    ("AAAA.JK", "income", "Net Income", 40, 54),
    ("AAAA.JK", "income", "Net Interest Income", 70, NAN),
    ("AAAA.JK", "balance", "Total Assets", 1400, 1500),
    ("AAAA.JK", "balance", "Total Liabilities Net Minority Interest", 1200, 1250),
    ("AAAA.JK", "balance", "Total Equity Gross Minority Interest", 200, 250),
    ("AAAA.JK", "cashflow", "Free Cash Flow", 30, 35),
    ("BBBB.JK", "income", "Total Revenue", 150, 0),
    ("BBBB.JK", "income", "Net Income", 21, 2.5),
    ("BBBB.JK", "income", "Net Income Common Stockholders", 20, 2),
    ("BBBB.JK", "balance", "Total Assets", 290, 300),
    ("BBBB.JK", "balance", "Total Liabilities Net Minority Interest", 130, 140),
    ("BBBB.JK", "balance", "Total Equity Gross Minority Interest", 160, 160),
    ("BBBB.JK", "cashflow", "Free Cash Flow", NAN, NAN),
    ("CCCC.JK", "income", "Total Revenue", 15, NAN),
    ("CCCC.JK", "income", "Net Income", -90, -0.2),
    ("CCCC.JK", "balance", "Total Assets", NAN, 46),
    ("CCCC.JK", "balance", "Total Liabilities Net Minority Interest", NAN, 16),
    ("CCCC.JK", "balance", "Total Equity Gross Minority Interest", NAN, 30),
    ("EEEE.JK", "income", "Total Revenue", 10, 11),
]
FILES = {"income": "income_statement_raw.csv", "balance": "balance_sheet_raw.csv", "cashflow": "cashflow_raw.csv"}
EXTRACTED = dt.datetime(2026, 1, 5, 8, 0, tzinfo=dt.timezone.utc)


def _amount(v: float) -> float:
    return v if math.isnan(v) else float(v * T)


def raw_rows() -> list[tuple]:
    """Long rows of the companies whose extract succeeds (AAAA, BBBB, CCCC)."""
    names = dict(COMPANIES)
    rows = []
    for ticker, kind, item, v24, v25 in WIDE:
        if ticker == "EEEE.JK":
            continue
        for period, v in ((P24, v24), (P25, v25)):
            rows.append((item, period, _amount(v), ticker, names[ticker], FILES[kind], EXTRACTED))
    return rows


def landed_rows() -> list[tuple]:
    rows = []
    lid = 0
    fetched = dt.datetime(2026, 11, 20, 9, 30, tzinfo=dt.timezone.utc)
    for ticker, kind, item, v24, v25 in WIDE:
        lid += 1
        cells = [(P24, None if math.isnan(v24) else _amount(v24)), (P25, None if math.isnan(v25) else _amount(v25))]
        rows.append((lid, ticker, kind, item, cells, None, fetched + dt.timedelta(minutes=lid)))
    rows.append((lid + 1, "DDDD.JK", "income", "Total Revenue", [], None, fetched))
    # A made-up unreadable landing line for the test.
    rows.append((lid + 2, "EEEE.JK", "cashflow", None, None, '{"line_item": "Free Cash', fetched))
    return rows


def stored_rows() -> list[tuple]:
    """The facts a load of ``raw_rows`` writes, with ids."""
    out = []
    for i, (item, period, value, ticker, _, source, _) in enumerate(raw_rows(), start=1):
        if math.isnan(value):
            continue
        kind = {v: k for k, v in FILES.items()}[source]
        out.append(
            (i, ticker, kind, item, dt.date.fromisoformat(period), Decimal(str(value)).quantize(Decimal("0.000001")), EXTRACTED)
        )
    return out


def write_golden(spark: SparkSession, base_dir: str) -> str:
    """Write the golden table set as ``<table>.parquet`` folders under ``base_dir``."""
    frames = {
        "company_list": spark.createDataFrame(COMPANIES, "ticker string, company_name string"),
        "sector_map": spark.createDataFrame(SECTORS, "ticker string, sector string"),
        "ticker_aliases": spark.createDataFrame(ALIASES, "ticker string, alias string"),
        "core_metric_map": spark.createDataFrame(DEFAULT_CORE_METRICS, "line_item string, metric_category string"),
        "audit_terms": spark.createDataFrame([(t,) for t in DEFAULT_AUDIT_TERMS], "term string"),
        "raw_statement_rows": spark.createDataFrame(raw_rows(), RAW_ROW),
        "landed_statements": spark.createDataFrame(landed_rows(), LANDED_LINE),
        "stored_facts": spark.createDataFrame(stored_rows(), FACT),
    }
    for name, df in frames.items():
        df.coalesce(1).write.parquet(f"{base_dir}/{name}.parquet")
    return base_dir
