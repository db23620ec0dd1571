"""The serving view: stored facts with company, sector and core-metric flags.

The view keeps one row per fact of a configured company (an inner join to
the company list, whose ticker is unique) and marks a fact as core when its
line item exactly equals a core line item, whatever its statement type.

Dimension joins are plain equi-joins: the planner broadcasts a dimension only
when its measured size is under ``spark.sql.autoBroadcastJoinThreshold``. In a
sort-merge join a company's facts are dealt out to several tasks.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import year_start
from ledgerlens.operators.spread import spread_join
from ledgerlens.schemas import VIEW_COLUMNS


def configured(facts: DataFrame, company_list: DataFrame) -> DataFrame:
    """Facts whose ticker is in the company list (exact match)."""
    return facts.join(company_list.select("ticker"), "ticker", "left_semi")


def financials_view(
    facts: DataFrame,
    company_list: DataFrame,
    sector_map: DataFrame,
    core_metric_map: DataFrame,
) -> DataFrame:
    """Every fact of a configured company with name, sector, core flag and category."""
    companies = company_list.select("ticker", "company_name")
    sectors = sector_map.select("ticker", "sector")
    core = core_metric_map.select(
        F.col("line_item").alias("core_line_item"), "metric_category"
    )
    return (
        spread_join(facts, companies.join(sectors, "ticker", "left"), "ticker", ["line_item", "period"])
        .join(core, F.col("line_item") == F.col("core_line_item"), "left")
        .withColumn("is_core_metric", F.col("core_line_item").isNotNull())
        .select(*VIEW_COLUMNS)
    )


def register_financials_view(view: DataFrame, name: str = "financials") -> DataFrame:
    """Register the view under a name so SQL users can query it."""
    view.createOrReplaceTempView(name)
    return view


def core_facts(
    facts: DataFrame,
    company_list: DataFrame | None,
    core_metric_map: DataFrame,
    line_items: Iterable[str] | None = None,
) -> DataFrame:
    """Core facts of configured companies, with their metric category and year.

    ``line_items`` narrows to exact labels; the filter reaches the Parquet
    scan as a pushed ``In`` predicate. A label that is not in the core map
    is never kept, whatever ``line_items`` says.
    """
    rows = facts
    if line_items is not None:
        rows = rows.where(F.col("line_item").isin(list(line_items)))
    if company_list is not None:
        rows = configured(rows, company_list)
    core = core_metric_map.select("line_item", "metric_category")
    return rows.join(core, "line_item").withColumn("period_year", year_start("period")).withColumn(
        "year", F.year("period")
    )


def select_tickers(rows: DataFrame, tickers: Iterable[str] | DataFrame | None) -> DataFrame:
    """Keep rows of the selected tickers: a short list or a relation of tickers."""
    if tickers is None:
        return rows
    if isinstance(tickers, DataFrame):
        return rows.join(tickers.select("ticker"), "ticker", "left_semi")
    return rows.where(F.col("ticker").isin(list(tickers)))
