"""Dashboard reports over the serving view.

Four worksheets (revenue and net income trend, total assets ranking, capital
structure, profitability margin) plus the spot checks and small summaries a
dashboard shows beside them. All read only core facts of configured
companies; the line-item and date filters are pushed into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import percent_label, ratio, trillions_label
from ledgerlens.operators.ranking import global_rank
from ledgerlens.operators.view import core_facts, financials_view, register_financials_view, select_tickers
from ledgerlens.schemas import (
    DEFAULT_MAX_MARGIN,
    NET_INCOME,
    TOTAL_ASSETS,
    TOTAL_EQUITY,
    TOTAL_LIABILITIES,
    TOTAL_REVENUE,
)
from ledgerlens.sources.tables import FinTables

DEFAULT_RANGE = (dt.date(2025, 1, 1), dt.date(2025, 12, 31))


def _view(t: FinTables) -> DataFrame:
    return financials_view(t.stored_facts, t.company_list, t.sector_map, t.core_metric_map)


def _in_range(rows: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    return rows.where(F.col("period").between(F.lit(lo), F.lit(hi)))


# ---------------------------------------------------------------- the view


def financials(spark: SparkSession, base_dir: str) -> DataFrame:
    """The serving view, registered as the temporary view ``financials``."""
    return register_financials_view(_view(FinTables(spark, base_dir)))


def count_by_statement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts per statement type in the stored fact table."""
    facts = FinTables(spark, base_dir).stored_facts
    return facts.groupBy("statement_type").agg(F.count("*").alias("n_facts"))


def count_by_core_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """View rows that are core metrics and rows that are not."""
    return _view(FinTables(spark, base_dir)).groupBy("is_core_metric").agg(F.count("*").alias("n_rows"))


def preview_rows(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """Any ``n`` rows of the serving view."""
    return _view(FinTables(spark, base_dir)).limit(n)


def preview_core_rows(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Any ``n`` core-metric rows of the serving view."""
    return _view(FinTables(spark, base_dir)).where("is_core_metric").limit(n)


# ---------------------------------------------------------------- worksheets


def trend(core_rows: DataFrame) -> DataFrame:
    """Yearly sums per company and line item: two period ends in a year add up."""
    return core_rows.groupBy("ticker", "line_item", "period_year").agg(F.sum("value").alias("value"))


def revenue_income_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly revenue and net income per company, all companies and years."""
    t = FinTables(spark, base_dir)
    rows = core_facts(t.stored_facts, t.company_list, t.core_metric_map, [TOTAL_REVENUE, NET_INCOME])
    return trend(rows)


def total_assets_ranking(
    spark: SparkSession, base_dir: str, lo: dt.date = DEFAULT_RANGE[0], hi: dt.date = DEFAULT_RANGE[1]
) -> DataFrame:
    """Companies by total assets summed over ``[lo, hi]``, largest first, labelled in trillions."""
    t = FinTables(spark, base_dir)
    rows = _in_range(core_facts(t.stored_facts, t.company_list, t.core_metric_map, [TOTAL_ASSETS]), lo, hi)
    totals = rows.groupBy("ticker").agg(F.sum("value").alias("total_assets"))
    ranked = global_rank(totals, "total_assets", [F.desc_nulls_last("total_assets"), F.asc("ticker")]).withColumn("rank", F.col("rank").cast("int"))
    return ranked.select("ticker", "total_assets", "rank", trillions_label("total_assets").alias("label"))


def capital_structure(
    spark: SparkSession, base_dir: str, lo: dt.date = DEFAULT_RANGE[0], hi: dt.date = DEFAULT_RANGE[1]
) -> DataFrame:
    """Liabilities and equity per company over ``[lo, hi]`` with the stacked total and its rank."""
    t = FinTables(spark, base_dir)
    rows = _in_range(
        core_facts(t.stored_facts, t.company_list, t.core_metric_map, [TOTAL_LIABILITIES, TOTAL_EQUITY]),
        lo,
        hi,
    )
    parts = rows.groupBy("ticker", "line_item").agg(F.sum("value").alias("value"))
    stacks = parts.groupBy("ticker").agg(F.sum("value").alias("stack_total"))
    ranked = global_rank(stacks, "stack_total", [F.desc_nulls_last("stack_total"), F.asc("ticker")]).withColumn("rank", F.col("rank").cast("int"))
    return parts.join(ranked, "ticker").select("ticker", "line_item", "value", "stack_total", "rank")


def margins(core_rows: DataFrame) -> DataFrame:
    """Per company and year: bar figure (revenue plus net income), both sides and net margin."""
    is_rev = F.col("line_item") == TOTAL_REVENUE
    is_ni = F.col("line_item") == NET_INCOME
    return (
        core_rows.groupBy("ticker", "period_year")
        .agg(
            F.sum("value").alias("bar_value"),
            F.sum(F.when(is_rev, F.col("value"))).alias("revenue"),
            F.sum(F.when(is_ni, F.col("value"))).alias("net_income"),
        )
        .withColumn("net_margin", ratio("net_income", "revenue"))
    )


def margin_rows(t: FinTables, tickers: Iterable[str] | DataFrame | None = None) -> DataFrame:
    """Per selected configured company and year: bar figure, revenue, net income and net margin."""
    rows = core_facts(t.stored_facts, t.company_list, t.core_metric_map, [TOTAL_REVENUE, NET_INCOME])
    return margins(select_tickers(rows, tickers))


def profitability_margin(
    spark: SparkSession, base_dir: str, tickers: Iterable[str] | DataFrame | None = None
) -> DataFrame:
    """Net margin per selected company and year, with the bar figure and a percent label."""
    result = margin_rows(FinTables(spark, base_dir), tickers)
    return result.select(
        "ticker",
        "period_year",
        "bar_value",
        "revenue",
        "net_income",
        "net_margin",
        percent_label("net_margin").alias("margin_label"),
    )


def max_selected_margin(
    spark: SparkSession,
    base_dir: str,
    selection: DataFrame | None = None,
    default: float = DEFAULT_MAX_MARGIN,
) -> DataFrame:
    """Largest net margin among selected (ticker, period_year) pairs, or ``default``.

    ``selection`` is a relation of ``ticker, period_year``; None selects every pair.
    """
    result = margin_rows(FinTables(spark, base_dir))
    if selection is not None:
        result = result.join(selection.select("ticker", "period_year"), ["ticker", "period_year"], "left_semi")
    return result.agg(F.coalesce(F.max("net_margin"), F.lit(default)).alias("max_margin"))


# ---------------------------------------------------------------- company-level


def company_display_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display label per configured company: its alias, else the ticker."""
    t = FinTables(spark, base_dir)
    aliases = t.ticker_aliases.select("ticker", "alias")
    return t.company_list.join(aliases, "ticker", "left").select(
        "ticker", "company_name", F.coalesce("alias", "ticker").alias("display_name")
    )


def latest_total_assets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total assets at each company's latest balance-sheet date."""
    t = FinTables(spark, base_dir)
    rows = t.stored_facts.where((F.col("statement_type") == "balance") & (F.col("line_item") == TOTAL_ASSETS))
    rows = rows.join(t.company_list.select("ticker"), "ticker", "left_semi")
    latest = rows.groupBy("ticker").agg(F.max_by(F.struct("period", "value"), "period").alias("s"))
    return latest.select("ticker", F.col("s.period").alias("period"), F.col("s.value").alias("total_assets"))


def financial_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly return on assets and equity, debt to equity and operating expense ratio."""
    t = FinTables(spark, base_dir)
    wide = by_category(core_facts(t.stored_facts, t.company_list, t.core_metric_map), ["ticker", "period_year"])
    return wide.select(
        "ticker",
        "period_year",
        ratio("net_income", "total_assets").alias("roa"),
        ratio("net_income", "total_equity").alias("roe"),
        ratio("total_liabilities", "total_equity").alias("debt_to_equity"),
        ratio("operating_expense", "revenue").alias("opex_ratio"),
    )


CATEGORIES = ["revenue", "net_income", "total_assets", "total_liabilities", "total_equity", "operating_expense"]


def by_category(core_rows: DataFrame, keys: list[str]) -> DataFrame:
    """Sum core values per key and metric category, one column per category."""
    sums = [
        F.sum(F.when(F.col("metric_category") == c, F.col("value"))).alias(c) for c in CATEGORIES
    ]
    return core_rows.groupBy(*keys).agg(*sums)


def core_metrics_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per company and period with the six core metrics side by side."""
    t = FinTables(spark, base_dir)
    rows = core_facts(t.stored_facts, None, t.core_metric_map)
    return by_category(rows, ["ticker", "period"]).select("ticker", "period", *CATEGORIES)


def yearly_item(t: FinTables, line_item: str) -> DataFrame:
    """Per configured company and calendar year, the sum of one core line item."""
    rows = core_facts(t.stored_facts, t.company_list, t.core_metric_map, [line_item])
    return rows.groupBy("ticker", "year").agg(F.sum("value").alias("amount"))


def revenue_growth_yoy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year-over-year revenue growth per company; a missing year breaks the chain."""
    revenue = yearly_item(FinTables(spark, base_dir), TOTAL_REVENUE).withColumnRenamed("amount", "revenue")
    previous = revenue.select(
        "ticker", (F.col("year") + 1).alias("year"), F.col("revenue").alias("prev_revenue")
    )
    joined = revenue.join(previous, ["ticker", "year"], "left")
    growth = ratio("revenue", "prev_revenue") - F.lit(1.0)
    return joined.select(
        "ticker", F.col("year").cast("int").alias("year"), "revenue", "prev_revenue", growth.alias("growth")
    )


def consecutive_loss_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Longest run of consecutive loss-making calendar years per company."""
    income = yearly_item(FinTables(spark, base_dir), NET_INCOME)
    losses = income.where(F.col("amount") < 0).select("ticker", "year")
    # Consecutive years share year minus their position among the company's loss years.
    island = F.col("year") - F.row_number().over(Window.partitionBy("ticker").orderBy("year"))
    runs = (
        losses.withColumn("island", island)
        .groupBy("ticker", "island")
        .agg(F.count("*").alias("run_years"), F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    )
    best = Window.partitionBy("ticker").orderBy(F.desc("run_years"), F.asc("first_year"))
    return (
        runs.withColumn("r", F.row_number().over(best))
        .where("r = 1")
        .select(
            "ticker",
            F.col("run_years").cast("int").alias("run_years"),
            F.col("first_year").cast("int").alias("first_year"),
            F.col("last_year").cast("int").alias("last_year"),
        )
    )


def company_history_span(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per configured company: first and last period, distinct periods, items, facts and types."""
    t = FinTables(spark, base_dir)
    facts = t.stored_facts.join(t.company_list.select("ticker"), "ticker", "left_semi")
    return facts.groupBy("ticker").agg(
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.countDistinct("period").alias("n_periods"),
        F.countDistinct("statement_type", "line_item").alias("n_line_items"),
        F.count("*").alias("n_facts"),
        F.countDistinct("statement_type").alias("n_statement_types"),
    )


def stale_companies(spark: SparkSession, base_dir: str, cutoff: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Configured companies whose latest stored period is before ``cutoff``."""
    t = FinTables(spark, base_dir)
    latest = t.stored_facts.groupBy("ticker").agg(
        F.max("period").alias("last_period"), F.count("*").alias("n_facts")
    )
    return (
        latest.where(F.col("last_period") < F.lit(cutoff))
        .join(t.company_list.select("ticker", "company_name"), "ticker")
        .select("ticker", "company_name", "last_period", "n_facts")
    )


# Jobs of this module that take (spark, tables folder) and return a DataFrame.
JOBS = (
    "financials",
    "count_by_statement",
    "count_by_core_flag",
    "preview_rows",
    "preview_core_rows",
    "revenue_income_trend",
    "total_assets_ranking",
    "capital_structure",
    "profitability_margin",
    "max_selected_margin",
    "company_display_names",
    "latest_total_assets",
    "financial_ratios",
    "core_metrics_wide",
    "revenue_growth_yoy",
    "consecutive_loss_years",
    "company_history_span",
    "stale_companies",
)
