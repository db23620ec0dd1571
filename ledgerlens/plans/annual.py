"""Annual facts from quarterly statements, for companies and years without an annual figure.

Each quarter end belongs to one business year, the one that ends with or next
after it, so the four quarters of a year meet in one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.view import configured
from ledgerlens.plans.merging import append_new, continued
from ledgerlens.schemas import FACT_KEY, FACT_VALUE
from ledgerlens.session import work_dir
from ledgerlens.sources.intermediate import stored as stored_once
from ledgerlens.sources.tables import FinTables, read_table

SERIES = ["ticker", "statement_type", "line_item"]


def latest_quarters(quarterly: DataFrame, company_list: DataFrame, core_metric_map: DataFrame) -> DataFrame:
    """Core amounts of configured companies at month ends; of several for one key, the one fetched last, then the largest id."""
    dated = quarterly.where(F.col("value").isNotNull() & (F.col("period") == F.last_day("period")))
    core = configured(dated, company_list).join(core_metric_map.select("line_item"), "line_item", "left_semi")
    return core.groupBy(*FACT_KEY).agg(F.max_by("value", F.struct("fetched_at", "id")).alias("value"))


def annual_amounts(quarters: DataFrame, stored: DataFrame) -> DataFrame:
    """Annual facts from quarterly ones: flows summed over four quarters, balances as at the end of the year.

    A business year ends with the month of the company's latest stored period,
    or with December. Flows that lack a quarter and sums too large for a fact
    are left out.
    """
    year_ends = stored.groupBy("ticker").agg(F.month(F.max("period")).alias("last_month"))
    ahead = F.pmod(F.coalesce("last_month", F.lit(12)) - F.month("period"), F.lit(12))
    flow = F.col("statement_type").isin("income", "cashflow")
    placed = quarters.join(year_ends, "ticker", "left").withColumn("ahead", ahead)
    used = placed.where((flow & (F.col("ahead") % 3 == 0)) | ((F.col("statement_type") == "balance") & (F.col("ahead") == 0)))
    return (
        used.groupBy(*SERIES, F.last_day(F.add_months("period", F.col("ahead"))).alias("period"))
        .agg(F.count("*").alias("n"), F.sum("value").try_cast(FACT_VALUE).alias("value"))
        .where(((F.col("n") == 4) | (F.col("statement_type") == "balance")) & F.col("value").isNotNull())
        .select(*FACT_KEY, "value")
    )


def missing_years(annual: DataFrame, stored: DataFrame) -> DataFrame:
    """The annual facts for whose calendar year ``stored`` has no row of that company and line item."""
    known = stored.select(*SERIES, F.year("period").alias("year")).distinct()
    return annual.withColumn("year", F.year("period")).join(known, [*SERIES, "year"], "left_anti").drop("year")


def annual_facts_from_quarters(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Fill gaps in the annual facts from quarterly statements; return the facts added.

    They go to the fact table below ``root``, which continues the stored facts,
    so a second run on it adds nothing.
    """
    t = FinTables(spark, base_dir)
    table = f"{root or work_dir(spark, 'annual_facts_from_quarters')}/facts"
    quarters = stored_once(latest_quarters(read_table(spark, base_dir, "quarterly_facts"), t.company_list, t.core_metric_map), "quarters")
    stored = continued(t.stored_facts, table, quarters)
    added = stored_once(missing_years(annual_amounts(quarters, stored), stored), "annual-facts")
    append_new(added, stored, table)
    return added


# Jobs of this module that take (spark, tables folder) and return a DataFrame.
JOBS = ("annual_facts_from_quarters",)
