"""Data-quality profiles of the raw rows and the stored facts.

These answer the questions that decide whether two figures may be compared:
is a label split into variants, did a company change its name or its fiscal
year end, does one label sit in two statements, does a year hold two period
ends, and do the balance sheets balance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import (
    is_infinite,
    is_missing_value,
    normalize_label,
    statement_type_of,
    strict_date,
)
from ledgerlens.operators.view import configured
from ledgerlens.schemas import TOTAL_ASSETS, TOTAL_EQUITY, TOTAL_LIABILITIES, TOTAL_REVENUE
from ledgerlens.sources.tables import FinTables

RAW_COLUMNS = ["line_item", "period", "value", "ticker", "company_name", "source_file", "extracted_at"]


def raw_quality_summary(spark: SparkSession, base_dir: str, late_days: int = 30) -> DataFrame:
    """Per raw file: missing, NaN and infinite values, bad periods, blank labels, repeats, restatements, late rows."""
    raw = FinTables(spark, base_dir).raw_rows
    first_seen = raw.groupBy("ticker").agg(F.min("extracted_at").alias("first_extracted"))
    late = F.col("extracted_at") > F.col("first_extracted") + F.expr(f"INTERVAL {int(late_days)} DAYS")
    counts = (
        raw.join(first_seen, "ticker", "left")
        .groupBy("source_file")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("value").isNull()).alias("null_values"),
            F.count_if(F.isnan("value")).alias("nan_values"),
            F.count_if(is_infinite("value")).alias("infinite_values"),
            F.count_if(F.col("period").isNull()).alias("null_periods"),
            F.count_if(F.col("period").isNotNull() & strict_date("period").isNull()).alias("bad_periods"),
            F.count_if(F.col("line_item").isNull()).alias("null_line_items"),
            F.count_if(late).alias("late_rows"),
        )
    )
    distinct_rows = raw.select(*RAW_COLUMNS).distinct().groupBy("source_file").agg(
        F.count("*").alias("n_distinct")
    )
    finite = F.col("value").isNotNull() & ~F.isnan("value") & ~is_infinite("value")
    restated = (
        raw.where(F.col("ticker").isNotNull() & F.col("line_item").isNotNull() & F.col("period").isNotNull())
        .where(finite)
        .groupBy("source_file", "ticker", "line_item", "period")
        .agg(F.min("value").alias("vmin"), F.max("value").alias("vmax"))
        .where(F.col("vmin") != F.col("vmax"))
        .groupBy("source_file")
        .agg(F.count("*").alias("restated_keys"))
    )
    return (
        counts.join(distinct_rows, "source_file", "left")
        .join(restated, "source_file", "left")
        .select(
            "source_file",
            "n_rows",
            "null_values",
            "nan_values",
            "infinite_values",
            "null_periods",
            "bad_periods",
            "null_line_items",
            (F.col("n_rows") - F.col("n_distinct")).alias("exact_repeats"),
            F.coalesce("restated_keys", F.lit(0)).cast("bigint").alias("restated_keys"),
            "late_rows",
        )
    )


def line_item_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels that differ only by case or white space, grouped by their normalised form."""
    raw = FinTables(spark, base_dir).raw_rows
    labels = raw.where(F.col("line_item").isNotNull()).groupBy("line_item").agg(F.count("*").alias("n"))
    return (
        labels.withColumn("normalized", normalize_label("line_item"))
        .groupBy("normalized")
        .agg(F.array_sort(F.collect_list("line_item")).alias("variants"), F.sum("n").alias("n_rows"))
        .where(F.size("variants") >= 2)
    )


def company_name_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ticker and name in the raw rows: period range, extraction times and rows."""
    raw = FinTables(spark, base_dir).raw_rows
    per_name = raw.groupBy("ticker", "company_name").agg(
        F.min(strict_date("period")).alias("first_period"),
        F.max(strict_date("period")).alias("last_period"),
        F.min("extracted_at").alias("first_extracted"),
        F.max("extracted_at").alias("last_extracted"),
        F.count("*").alias("n_rows"),
    )
    names = per_name.groupBy("ticker").agg(F.count("*").alias("n_names"))
    return per_name.join(names, "ticker")


def item_in_multiple_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line items stored under two or more statement types."""
    facts = FinTables(spark, base_dir).stored_facts
    per_company = facts.groupBy("line_item", "ticker").agg(F.countDistinct("statement_type").alias("k"))
    companies = per_company.where(F.col("k") >= 2).groupBy("line_item").agg(F.count("*").alias("n_companies"))
    items = facts.groupBy("line_item").agg(
        F.array_sort(F.collect_set("statement_type")).alias("statement_types"), F.count("*").alias("n_facts")
    )
    return (
        items.where(F.size("statement_types") >= 2)
        .join(companies, "line_item", "left")
        .select(
            "line_item",
            "statement_types",
            F.coalesce("n_companies", F.lit(0)).cast("bigint").alias("n_companies"),
            "n_facts",
        )
    )


def multiple_period_ends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Company-years with two or more distinct period ends."""
    facts = FinTables(spark, base_dir).stored_facts
    return (
        facts.groupBy("ticker", F.year("period").alias("year"))
        .agg(F.array_sort(F.collect_set("period")).alias("periods"), F.count("*").alias("n_facts"))
        .where(F.size("periods") >= 2)
        .select("ticker", F.col("year").cast("int").alias("year"), "periods", "n_facts")
    )


def fiscal_year_end_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per company, the month-days its periods end on and whether that changed."""
    facts = FinTables(spark, base_dir).stored_facts
    return (
        facts.groupBy("ticker")
        .agg(
            F.array_sort(F.collect_set(F.date_format("period", "MM-dd"))).alias("period_ends"),
            F.date_format(F.max("period"), "MM-dd").alias("latest_period_end"),
        )
        .withColumn("changed", F.size("period_ends") >= 2)
    )


def balance_identity_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assets minus (liabilities plus equity) for every balance sheet holding all three."""
    facts = FinTables(spark, base_dir).stored_facts
    rows = facts.where(
        (F.col("statement_type") == "balance")
        & F.col("line_item").isin(TOTAL_ASSETS, TOTAL_LIABILITIES, TOTAL_EQUITY)
    )

    def pick(label: str, name: str):
        return F.max(F.when(F.col("line_item") == label, F.col("value"))).alias(name)

    def has(label: str, name: str):
        return F.max(F.col("line_item") == label).alias(name)

    sheets = rows.groupBy("ticker", "period").agg(
        pick(TOTAL_ASSETS, "total_assets"),
        pick(TOTAL_LIABILITIES, "total_liabilities"),
        pick(TOTAL_EQUITY, "total_equity"),
        has(TOTAL_ASSETS, "has_a"),
        has(TOTAL_LIABILITIES, "has_l"),
        has(TOTAL_EQUITY, "has_e"),
    )
    difference = F.col("total_assets") - (F.col("total_liabilities") + F.col("total_equity"))
    return (
        sheets.where("has_a AND has_l AND has_e")
        .withColumn("difference", difference)
        .withColumn("balanced", F.col("difference") == 0)
        .select("ticker", "period", "total_assets", "total_liabilities", "total_equity", "difference", "balanced")
    )


def common_size_income(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every income fact as a share of the same company-period's total revenue.

    Revenue per company and period is an aggregation joined back on that
    key, so a company-period with very many items is split by the join's
    skew handling instead of being gathered in one window task.
    """
    facts = FinTables(spark, base_dir).stored_facts.where(F.col("statement_type") == "income")
    revenue = (
        facts.where(F.col("line_item") == TOTAL_REVENUE)
        .groupBy("ticker", "period")
        .agg(F.max("value").alias("revenue"))
        .where(F.col("revenue").isNotNull() & (F.col("revenue") != 0))
    )
    return facts.join(revenue, ["ticker", "period"]).select(
        "ticker",
        "period",
        "line_item",
        "value",
        (F.col("value").cast("double") / F.col("revenue").cast("double")).alias("share"),
    )


def core_metric_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Company-years with facts but without every core metric, and which are missing."""
    t = FinTables(spark, base_dir)
    facts = configured(t.stored_facts, t.company_list)
    core = t.core_metric_map.select("line_item", "metric_category")
    per_year = (
        facts.join(core, "line_item", "left")
        .groupBy("ticker", F.year("period").alias("year"))
        .agg(F.collect_set("metric_category").alias("present"))
    )
    missing = F.array_sort(F.array_except("categories", "present"))
    return (
        per_year.withColumn("categories", core_categories(t.core_metric_map))
        .withColumn("missing", missing)
        .where(F.size("missing") > 0)
        .select(
            "ticker",
            F.col("year").cast("int").alias("year"),
            "missing",
            F.size("missing").cast("int").alias("n_missing"),
        )
    )


def core_categories(core_metric_map: DataFrame) -> Column:
    """The sorted metric categories of the core map, as one array for every row of a query."""
    return core_metric_map.agg(F.array_sort(F.collect_set("metric_category")).alias("categories")).scalar()


def restated_value_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct value a restated raw fact key has carried, with when it was extracted.

    A key (ticker, statement type, line item, period text) is restated when
    its finite values differ. One row per such key and value: first and last
    extraction time and the rows carrying it, plus the key's value count.
    """
    raw = FinTables(spark, base_dir).raw_rows.withColumn("statement_type", statement_type_of("source_file"))
    key = ["ticker", "statement_type", "line_item", "period"]
    rows = raw.where(
        F.col("ticker").isNotNull() & F.col("line_item").isNotNull() & F.col("period").isNotNull()
        & ~is_missing_value("value") & ~is_infinite("value")
    )
    per_value = rows.groupBy(*key, "value").agg(
        F.min("extracted_at").alias("first_extracted"),
        F.max("extracted_at").alias("last_extracted"),
        F.count("*").alias("n_rows"),
    )
    return per_value.withColumn("n_values", F.count("*").over(Window.partitionBy(*key))).where(F.col("n_values") >= 2).select(
        *key, "value", "first_extracted", "last_extracted", "n_rows", "n_values"
    )


def core_metric_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per core metric and year: companies reporting it among companies with any fact that year."""
    t = FinTables(spark, base_dir)
    facts = configured(t.stored_facts, t.company_list).withColumn("year", F.year("period"))
    active = facts.select("ticker", "year").distinct().groupBy("year").agg(F.count("*").alias("n_active"))
    core = t.core_metric_map.select("line_item", "metric_category")
    reporting = (
        facts.join(core, "line_item")
        .select("metric_category", "ticker", "year")
        .distinct()
        .groupBy("metric_category", "year")
        .agg(F.count("*").alias("n_companies"))
    )
    grid = active.withColumn("categories", core_categories(t.core_metric_map)).select(
        "year", "n_active", F.explode("categories").alias("metric_category")
    )
    return grid.join(reporting, ["metric_category", "year"], "left").select(
        "metric_category",
        F.col("year").cast("int").alias("year"),
        F.coalesce("n_companies", F.lit(0)).cast("bigint").alias("n_companies"),
        "n_active",
        (F.coalesce("n_companies", F.lit(0)) / F.col("n_active")).cast("double").alias("share"),
    )


def comparable_year_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per span of years, the companies that report every core metric in each of them, and their sectors.

    A company's years without a gap form a run. Runs are counted per sector and
    reach before their spans are listed, so the work depends on the years, not
    on the number of companies.
    """
    t = FinTables(spark, base_dir)
    core = t.core_metric_map.select("line_item")
    complete = (
        configured(t.stored_facts.where("value IS NOT NULL"), t.company_list)
        .join(core, "line_item", "left_semi")
        .groupBy("ticker", F.year("period").alias("year"))
        .agg(F.count_distinct("line_item").alias("n_items"))
        .where(F.col("n_items") == core.agg(F.count_distinct("line_item")).scalar())
    )
    run = F.col("year") - F.row_number().over(Window.partitionBy("ticker").orderBy("year"))
    runs = complete.withColumn("run", run).groupBy("ticker", "run").agg(F.min("year").alias("start"), F.max("year").alias("end"))
    alike = runs.join(t.sector_map.select("ticker", "sector"), "ticker", "left").groupBy("sector", "start", "end").agg(F.count("*").alias("n"))
    spans = alike.select("sector", "n", "end", F.explode(F.sequence("start", "end")).alias("first_year")).select(
        "sector", "n", "first_year", F.explode(F.sequence("first_year", "end")).alias("last_year")
    )
    # A company has at most one run around a span, so it counts once.
    return (
        spans.groupBy("first_year", "last_year", "sector")
        .agg(F.sum("n").alias("n"))
        .groupBy("first_year", "last_year")
        .agg(F.sum("n").alias("n_companies"), F.count("sector").alias("n_sectors"))
    )


# Jobs of this module that take (spark, tables folder) and return a DataFrame.
JOBS = (
    "raw_quality_summary",
    "line_item_name_variants",
    "company_name_history",
    "item_in_multiple_statements",
    "multiple_period_ends",
    "fiscal_year_end_profile",
    "balance_identity_check",
    "common_size_income",
    "core_metric_gaps",
    "restated_value_history",
    "core_metric_coverage",
    "comparable_year_spans",
)
