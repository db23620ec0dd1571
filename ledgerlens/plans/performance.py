"""How companies do over time: cash generation, trailing years, track records and mixed period lengths.

Annual figures come from the stored facts and agree with the margin report;
trailing figures come from the quarterly facts. All of them aggregate per
company and year or quarter before any window, so windows see a few dozen rows
per company.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import ratio, year_start
from ledgerlens.operators.view import configured
from ledgerlens.plans.reports import margin_rows
from ledgerlens.sources.tables import FinTables, read_table

#: Cash-flow line items by report column.
CASH_FLOW_ITEMS = {
    "operating_cash_flow": "Operating Cash Flow",
    "capital_expenditure": "Capital Expenditure",
    "free_cash_flow": "Free Cash Flow",
}


def cash_flow_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cash flows per company and year with cash conversion (of net income) and free cash flow margin (of revenue).

    Signs stay as stored, and a missing item is not derived from the others.
    """
    t = FinTables(spark, base_dir)
    items = t.stored_facts.where(
        (F.col("statement_type") == "cashflow") & F.col("line_item").isin(*CASH_FLOW_ITEMS.values()) & F.col("value").isNotNull()
    )
    flows = (
        configured(items, t.company_list)
        .groupBy("ticker", year_start("period").alias("period_year"))
        .agg(*(F.sum(F.when(F.col("line_item") == item, F.col("value"))).alias(c) for c, item in CASH_FLOW_ITEMS.items()))
    )
    profits = margin_rows(t).select("ticker", "period_year", "revenue", "net_income")
    return flows.join(profits, ["ticker", "period_year"], "left").select(
        "ticker",
        "period_year",
        *CASH_FLOW_ITEMS,
        ratio("operating_cash_flow", "net_income").alias("cash_conversion"),
        ratio("free_cash_flow", "revenue").alias("fcf_margin"),
    )


def trailing_year_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, net income and margin over the last four quarters at every quarter end, and total assets then.

    A sum needs a value in each of four calendar quarters in a row.
    """
    core = FinTables(spark, base_dir).core_metric_map.select("line_item", "metric_category")
    wanted = core.where(F.col("metric_category").isin("revenue", "net_income", "total_assets"))
    facts = read_table(spark, base_dir, "quarterly_facts").where("value IS NOT NULL").join(wanted, "line_item")
    quarter = F.year("period") * 4 + F.quarter("period") - 1
    amounts = [
        F.sum(F.when(F.col("metric_category") == c, F.col("value"))).alias(c) for c in ("revenue", "net_income", "total_assets")
    ]
    quarters = facts.groupBy("ticker", quarter.alias("quarter")).agg(*amounts)
    last_four = Window.partitionBy("ticker").orderBy("quarter").rangeBetween(-3, 0)
    sums = [
        F.when(F.count(c).over(last_four) == 4, F.sum(c).over(last_four)).cast("decimal(38,6)").alias(c)
        for c in ("revenue", "net_income")
    ]
    quarter_end = F.last_day(F.make_date(F.expr("quarter div 4").cast("int"), (F.col("quarter") % 4 + 1) * 3, F.lit(1)))
    return quarters.select("ticker", quarter_end.alias("quarter_end"), *sums, "total_assets").select(
        "ticker", "quarter_end", "revenue", "net_income", ratio("net_income", "revenue").alias("net_margin"), "total_assets"
    )


def company_track_record(spark: SparkSession, base_dir: str, first: int = 2022, last: int = 2025) -> DataFrame:
    """Whether each company grew and earned in every year from ``first`` to ``last``, with its worst and latest margin."""
    years = range(first, last + 1)
    year = F.year("period_year")
    rows = margin_rows(FinTables(spark, base_dir)).where(
        year.between(first, last) & (F.col("revenue").isNotNull() | F.col("net_income").isNotNull())
    )
    margin = F.col("net_margin")
    lowest = F.min(F.when(margin.isNotNull(), F.struct(margin.alias("margin"), year.alias("year"))))
    per_company = rows.groupBy("ticker").agg(
        F.count("net_margin").alias("n_margins"),
        F.count_if(margin > 0).alias("n_profitable"),
        lowest.alias("lowest"),
        F.max(F.when(year == last, margin)).alias("last_margin"),
        *(F.max(F.when(year == y, F.col("revenue"))).alias(f"revenue_{y}") for y in years),
    )
    growth = F.col(f"revenue_{first}").isNotNull()
    for y in years[1:]:
        growth = growth & F.coalesce(F.col(f"revenue_{y}") > F.col(f"revenue_{y - 1}"), F.lit(False))
    return per_company.select(
        "ticker",
        growth.alias("steady_growth"),
        (F.col("n_profitable") == len(years)).alias("always_profitable"),
        "n_margins",
        F.col("lowest.margin").alias("lowest_margin"),
        F.col("lowest.year").alias("lowest_year"),
        "last_margin",
    )


def quarter_period_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statements that mix quarterly and annual period ends, and the years whose sums would count both."""
    annual, quarterly = FinTables(spark, base_dir).stored_facts, read_table(spark, base_dir, "quarterly_facts")
    key = ["ticker", "statement_type"]
    periods = annual.select(*key, "period").union(quarterly.select(*key, "period")).distinct()
    month = F.year("period") * 12 + F.month("period")
    step = month - F.lag(month).over(Window.partitionBy(*key).orderBy("period"))
    per_year = (
        periods.withColumn("step", step)
        .groupBy(*key, F.year("period").alias("year"))
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("step") == 3).alias("quarterly"),
            F.count_if(F.col("step") == 12).alias("annual"),
            F.min(F.when(F.col("step") == 3, F.col("period"))).alias("first"),
        )
    )
    return (
        per_year.groupBy(*key)
        .agg(
            F.sum("quarterly").alias("quarterly_steps"),
            F.sum("annual").alias("annual_steps"),
            F.min("first").alias("first_quarterly"),
            F.array_sort(F.collect_list(F.when(F.col("n") > 1, F.col("year")))).alias("summed_years"),
        )
        .where("quarterly_steps > 0 AND annual_steps > 0")
    )


# Jobs of this module that take (spark, tables folder) and return a DataFrame.
JOBS = (
    "cash_flow_report",
    "trailing_year_metrics",
    "company_track_record",
    "quarter_period_check",
)
