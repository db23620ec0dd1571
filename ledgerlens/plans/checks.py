"""Integrity checks: the constraints of the company and fact tables as queries.

Parquet tables enforce no keys, so each constraint (unique keys, required
columns, length limits, known company, convertible types) is a query that
returns the offending rows or groups; an empty result means the rule holds.
Every check aggregates first (map-side combined) and joins only the small
aggregated result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import is_infinite, is_missing_value, statement_type_of, strict_date
from ledgerlens.schemas import FACT_KEY, MAX_COMPANY_NAME, MAX_LINE_ITEM, MAX_TICKER
from ledgerlens.sources.tables import FinTables


def duplicate_fact_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw fact keys (period as text) carried by two or more loadable rows."""
    raw = FinTables(spark, base_dir).raw_rows
    rows = raw.withColumn("statement_type", statement_type_of("source_file")).where(
        ~is_missing_value("value")
        & F.col("ticker").isNotNull()
        & F.col("line_item").isNotNull()
        & F.col("period").isNotNull()
    )
    return (
        rows.groupBy("ticker", "statement_type", "line_item", "period")
        .agg(F.count("*").alias("n_rows"), F.countDistinct("value").alias("n_values"))
        .where(F.col("n_rows") >= 2)
    )


def duplicate_company_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickers seen under two or more company names in the raw rows."""
    raw = FinTables(spark, base_dir).raw_rows
    per_ticker = raw.groupBy("ticker").agg(
        F.array_sort(F.collect_set("company_name")).alias("names"), F.count("*").alias("n_rows")
    )
    return per_ticker.withColumn("n_names", F.size("names").cast("bigint")).where(F.col("n_names") >= 2).select(
        "ticker", "names", "n_names", "n_rows"
    )


def orphan_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw tickers with no entry in the company list, with their row counts."""
    t = FinTables(spark, base_dir)
    counts = t.raw_rows.groupBy("ticker").agg(F.count("*").alias("n_rows"))
    return counts.join(t.company_list.select("ticker"), "ticker", "left_anti")


def required_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows with NULL in a column the fact table requires, per statement type."""
    raw = FinTables(spark, base_dir).raw_rows.withColumn("statement_type", statement_type_of("source_file"))
    required = ["ticker", "line_item", "period"]
    counts = raw.groupBy("statement_type").agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required])
    long = counts.unpivot("statement_type", required, "column_name", "n_rows")
    return long.where(F.col("n_rows") > 0)


def length_limits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw text values longer than the fact and company tables allow."""
    raw = FinTables(spark, base_dir).raw_rows
    limits = {"ticker": MAX_TICKER, "company_name": MAX_COMPANY_NAME, "line_item": MAX_LINE_ITEM}
    over = F.array(
        *[
            F.when(F.length(c) > n, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
            for c, n in limits.items()
        ]
    )
    exploded = raw.select(F.explode(F.filter(over, lambda x: x.isNotNull())).alias("o")).select("o.*")
    return exploded.groupBy("column_name", "value").agg(F.count("*").alias("n_rows")).select(
        "column_name", "value", F.length("value").alias("length"), "n_rows"
    )


def type_coercion_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows whose period is not a strict date or whose value is infinite."""
    raw = FinTables(spark, base_dir).raw_rows
    rows = raw.where(~is_missing_value("value") & F.col("period").isNotNull())
    reason = F.when(strict_date("period").isNull(), F.lit("bad_period")).when(
        is_infinite("value"), F.lit("infinite_value")
    )
    return (
        rows.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("line_item", "period", "value", "ticker", "source_file", "reason")
    )


def stored_key_violations(facts: DataFrame, company_list: DataFrame) -> DataFrame:
    """Rule violations of a stored fact table: ids, natural keys, NULLs, unknown companies."""
    dup_id = (
        facts.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count("*").alias("n_rows"))
        .where("n_rows > 1")
        .select(F.lit("duplicate_id").alias("rule"), F.col("id").cast("string").alias("key"), "n_rows")
    )
    dup_key = (
        facts.groupBy(*FACT_KEY)
        .agg(F.count("*").alias("n_rows"))
        .where("n_rows > 1")
        .select(
            F.lit("duplicate_key").alias("rule"),
            F.concat_ws(
                "|",
                F.coalesce(F.col("ticker"), F.lit("")),
                F.coalesce(F.col("statement_type"), F.lit("")),
                F.coalesce(F.col("line_item"), F.lit("")),
                F.coalesce(F.date_format("period", "yyyy-MM-dd"), F.lit("")),
            ).alias("key"),
            "n_rows",
        )
    )
    orphans = (
        facts.where(F.col("ticker").isNotNull())
        .groupBy("ticker")
        .agg(F.count("*").alias("n_rows"))
        .join(company_list.select("ticker"), "ticker", "left_anti")
        .select(F.lit("orphan").alias("rule"), F.col("ticker").alias("key"), "n_rows")
    )
    required = ["id", "ticker", "statement_type", "line_item", "period"]
    nulls = (
        facts.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required])
        .unpivot([], required, "key", "n_rows")
        .where(F.col("n_rows") > 0)
        .select(F.lit("null_required").alias("rule"), "key", "n_rows")
    )
    return dup_id.unionByName(dup_key).unionByName(orphans).unionByName(nulls)


def stored_key_integrity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key, NULL and company violations of the stored fact table; no rows when it is sound."""
    t = FinTables(spark, base_dir)
    return stored_key_violations(t.stored_facts, t.company_list)


def sector_map_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Configured companies without a sector label, and labels for unconfigured tickers."""
    t = FinTables(spark, base_dir)
    companies = t.company_list.select("ticker")
    sectors = t.sector_map.select("ticker", "sector")
    no_sector = companies.join(sectors, "ticker", "left_anti").select(
        "ticker", F.lit("no_sector").alias("issue"), F.lit(None).cast("string").alias("sector")
    )
    no_company = sectors.join(companies, "ticker", "left_anti").select(
        "ticker", F.lit("no_company").alias("issue"), "sector"
    )
    return no_sector.unionByName(no_company)


# Jobs of this module that take (spark, tables folder) and return a DataFrame.
JOBS = (
    "duplicate_fact_keys",
    "duplicate_company_names",
    "orphan_facts",
    "required_columns",
    "length_limits",
    "type_coercion_violations",
    "stored_key_integrity",
    "sector_map_gaps",
)
