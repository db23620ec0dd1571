"""Sector-level comparisons over the hand-kept sector labels.

Sector labels come from the sector map by ticker; where a report keeps
unmapped companies they form the NULL sector group. Sums run per company
first and per sector second, both as aggregations with map-side combine, so
a sector holding most companies never gathers its raw facts in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import ratio
from ledgerlens.operators.view import core_facts
from ledgerlens.plans.audit import coverage_counts, holders
from ledgerlens.plans.reports import margin_rows, yearly_item
from ledgerlens.schemas import NET_INCOME, TOTAL_ASSETS, TOTAL_REVENUE
from ledgerlens.sources.tables import FinTables


def _sectors(t: FinTables) -> DataFrame:
    return t.sector_map.select("ticker", "sector")


def sector_item_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each sector's companies (per file) that report each raw line item."""
    t = FinTables(spark, base_dir)
    counts = coverage_counts(t.raw_rows)
    sectors = _sectors(t)
    size = (
        counts.select("statement_type", "ticker")
        .distinct()
        .join(sectors, "ticker")
        .groupBy("sector", "statement_type")
        .agg(F.count("*").alias("sector_size"))
    )
    counts = (
        holders(counts)
        .join(sectors, "ticker")
        .groupBy("sector", "statement_type", "line_item")
        .agg(F.count("*").alias("n_companies"))
    )
    return counts.join(size, ["sector", "statement_type"]).select(
        "sector",
        "statement_type",
        "line_item",
        "n_companies",
        (F.col("n_companies") / F.col("sector_size")).cast("double").alias("share"),
    )


def sector_revenue_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly revenue and net income per sector with the number of reporting companies."""
    t = FinTables(spark, base_dir)
    rows = core_facts(t.stored_facts, t.company_list, t.core_metric_map, [TOTAL_REVENUE, NET_INCOME])
    per_company = rows.groupBy("ticker", "period_year").agg(
        F.sum(F.when(F.col("line_item") == TOTAL_REVENUE, F.col("value"))).alias("revenue"),
        F.sum(F.when(F.col("line_item") == NET_INCOME, F.col("value"))).alias("net_income"),
    )
    return (
        per_company.join(_sectors(t), "ticker", "left")
        .groupBy("sector", "period_year")
        .agg(F.sum("revenue").alias("revenue"), F.sum("net_income").alias("net_income"), F.count("*").alias("n_companies"))
    )


def sector_net_margin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net margin per sector and year from summed company figures, with loss and margin counts."""
    t = FinTables(spark, base_dir)
    per_company = margin_rows(t).join(_sectors(t), "ticker", "left")
    return (
        per_company.groupBy("sector", "period_year")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum("net_income").alias("net_income"),
            F.count_if(F.col("net_income") < 0).alias("n_loss"),
            F.count_if(F.col("net_margin").isNotNull()).alias("n_margin"),
        )
        .select(
            "sector",
            "period_year",
            "revenue",
            "net_income",
            ratio("net_income", "revenue").alias("net_margin"),
            "n_loss",
            "n_margin",
        )
    )


def sector_assets(t: FinTables) -> DataFrame:
    """Per labelled configured company and year: summed core total assets and sector."""
    return (
        yearly_item(t, TOTAL_ASSETS)
        .withColumnRenamed("amount", "total_assets")
        .join(_sectors(t), "ticker")
    )


def sector_asset_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each company's share of its sector's total assets per year, and its rank there."""
    assets = sector_assets(FinTables(spark, base_dir))
    totals = assets.groupBy("sector", "year").agg(F.sum("total_assets").alias("sector_total"))
    rank = F.row_number().over(
        Window.partitionBy("sector", "year").orderBy(F.desc_nulls_last("total_assets"), F.asc("ticker"))
    )
    return (
        assets.join(totals, ["sector", "year"])
        .withColumn("rank_in_sector", rank.cast("int"))
        .select(
            "ticker",
            F.col("year").cast("int").alias("year"),
            "sector",
            "total_assets",
            "sector_total",
            ratio("total_assets", "sector_total").alias("share"),
            "rank_in_sector",
        )
    )


def top_assets_per_sector(spark: SparkSession, base_dir: str, year: int = 2025, k: int = 5) -> DataFrame:
    """The ``k`` largest companies by total assets in each sector for one year.

    The filter ``rank <= k`` lets Spark cut each task's rows to ``k`` per
    sector before the shuffle (window group limit).
    """
    assets = sector_assets(FinTables(spark, base_dir)).where(F.col("year") == year)
    assets = assets.where(F.col("total_assets").isNotNull())
    order = Window.partitionBy("sector").orderBy(F.desc("total_assets"), F.asc("ticker"))
    return (
        assets.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("sector", F.col("rank").cast("int").alias("rank"), "ticker", "total_assets")
    )


def sector_size_multiples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median total assets of each sector's companies against the median of all other companies, per year.

    The other companies' median is found by its place: among all companies of
    the year, place ``k`` without a sector is place ``k`` plus the number of
    that sector's companies before it. So each company is ranked once, not
    once for every other sector.
    """
    assets = sector_assets(FinTables(spark, base_dir)).where("total_assets IS NOT NULL")
    order = ["total_assets", "ticker"]
    year, sector = Window.partitionBy("year"), Window.partitionBy("year", "sector")
    ranked = assets.select(
        "sector",
        "year",
        F.col("total_assets").cast("double").alias("amount"),
        F.row_number().over(year.orderBy(*order)).alias("place"),
        F.row_number().over(sector.orderBy(*order)).alias("own_place"),
        F.count("*").over(year).alias("n_year"),
        F.count("*").over(sector).alias("n_companies"),
    )
    n_others = F.col("n_year") - F.col("n_companies")

    def middle(n: Column) -> list[Column]:
        """Places of the middle two of ``n`` values, which are the same for an odd number."""
        return [F.floor((n + 1) / 2), F.floor(n / 2) + 1]

    def place_in_year(k: Column) -> Column:
        return F.max(k) + F.count_if(F.col("place") - F.col("own_place") < k)

    per_sector = ranked.groupBy("sector", "year").agg(
        F.max("n_companies").alias("n_companies"),
        F.avg(F.when(F.col("own_place").isin(middle(F.col("n_companies"))), F.col("amount"))).alias("median_assets"),
        F.array_distinct(F.array(*(place_in_year(k) for k in middle(n_others)))).alias("places"),
    )
    # Without other companies, the places lie outside the year and find nothing.
    others = (
        per_sector.select("sector", "year", F.explode("places").alias("place"))
        .join(ranked.select("year", "place", "amount"), ["year", "place"])
        .groupBy("sector", "year")
        .agg(F.avg("amount").alias("other_median"))
    )
    return per_sector.join(others, ["sector", "year"], "left").select(
        "sector",
        F.col("year").cast("int").alias("year"),
        "n_companies",
        "median_assets",
        "other_median",
        ratio("median_assets", "other_median").alias("multiple"),
    )


# Jobs of this module that take (spark, tables folder) and return a DataFrame.
JOBS = (
    "sector_item_coverage",
    "sector_revenue_trend",
    "sector_net_margin",
    "sector_asset_share",
    "top_assets_per_sector",
    "sector_size_multiples",
)
