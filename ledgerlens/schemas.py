"""Table schemas, statement files and the default lookup data."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw statement files and the statement type each one implies.
STATEMENT_FILES = {
    "income_statement_raw.csv": "income",
    "balance_sheet_raw.csv": "balance",
    "cashflow_raw.csv": "cashflow",
}
STATEMENT_TYPES = ("income", "balance", "cashflow")

# Column length limits of the company, fact and core-metric tables, in characters.
MAX_TICKER = 10
MAX_COMPANY_NAME = 100
MAX_SECTOR = 50
MAX_LINE_ITEM = 150
MAX_METRIC_CATEGORY = 50

# Default core line items (exact labels) and the metric category of each.
DEFAULT_CORE_METRICS = [
    ("Total Revenue", "revenue"),
    ("Net Income", "net_income"),
    ("Total Assets", "total_assets"),
    ("Total Liabilities Net Minority Interest", "total_liabilities"),
    ("Total Equity Gross Minority Interest", "total_equity"),
    ("Operating Expense", "operating_expense"),
]

# Default lower-case search terms of the line-item audit.
DEFAULT_AUDIT_TERMS = [
    "total revenue",
    "net income",
    "total assets",
    "total liabilities",
    "total equity",
    "operating income",
    "operating expense",
]

# Line items the dashboard reports read.
TOTAL_REVENUE = "Total Revenue"
NET_INCOME = "Net Income"
TOTAL_ASSETS = "Total Assets"
TOTAL_LIABILITIES = "Total Liabilities Net Minority Interest"
TOTAL_EQUITY = "Total Equity Gross Minority Interest"

# Value shown by the margin selector when nothing is selected.
DEFAULT_MAX_MARGIN = 3.4248931904736702

FACT_VALUE = T.DecimalType(28, 6)

RAW_ROW = T.StructType(
    [
        T.StructField("line_item", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("extracted_at", T.TimestampType()),
    ]
)

# Column order of a raw statement CSV file.
RAW_CSV = T.StructType([f for f in RAW_ROW.fields if f.name not in ("source_file", "extracted_at")])

CELL = T.StructType([T.StructField("period", T.StringType()), T.StructField("value", T.DoubleType())])

LANDED_LINE = T.StructType(
    [
        T.StructField("landing_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("statement_type", T.StringType()),
        T.StructField("line_item", T.StringType()),
        T.StructField("cells", T.ArrayType(CELL)),
        T.StructField("corrupt_record", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

COMPANY = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("sector", T.StringType()),
    ]
)

CORE_METRIC = T.StructType(
    [T.StructField("line_item", T.StringType()), T.StructField("metric_category", T.StringType())]
)

FACT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("statement_type", T.StringType()),
        T.StructField("line_item", T.StringType()),
        T.StructField("period", T.DateType()),
        T.StructField("value", FACT_VALUE),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

FACT_KEY = ["ticker", "statement_type", "line_item", "period"]

VIEW_COLUMNS = [
    "ticker",
    "company_name",
    "sector",
    "statement_type",
    "line_item",
    "period",
    "value",
    "is_core_metric",
    "metric_category",
]
