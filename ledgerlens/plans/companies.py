"""The company table: built from the raw statement rows and extended by every later fetch.

A stored company never changes or vanishes. A further fetch adds the companies
that the table lacks; where it names a stored company otherwise, the new name
is reported and the stored one stays.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.schemas import MAX_COMPANY_NAME, MAX_SECTOR, MAX_TICKER
from ledgerlens.session import work_dir
from ledgerlens.sources.intermediate import stored
from ledgerlens.sources.tables import FinTables
from ledgerlens.sources.versioned import commit_version, latest_version, read_latest

LOG = logging.getLogger(__name__)

#: Extraction time that parts the first further fetch from the second, in UTC.
SECOND_FETCH = dt.datetime(2026, 1, 15, tzinfo=dt.timezone.utc)


@dataclass
class CompanyBuild:
    """Result of building the company table: its companies, what kept it from being written, and changed names."""

    companies: DataFrame
    clashes: DataFrame
    written: bool
    path: str | None
    renamed: DataFrame | None = None


def companies_from_raw(raw: DataFrame, sector_map: DataFrame) -> DataFrame:
    """One row per distinct (ticker, company_name) seen in the raw rows, with the sector label."""
    pairs = raw.select("ticker", "company_name").distinct()
    return pairs.join(sector_map.select("ticker", "sector"), "ticker", "left").select(
        "ticker", "company_name", "sector"
    )


def company_violations(companies: DataFrame) -> DataFrame:
    """Tickers that would break the company table: two names, NULLs or over-long text."""
    names = companies.groupBy("ticker").agg(
        F.count("*").alias("n_names"), F.array_sort(F.collect_list("company_name")).alias("names")
    )
    clash = names.where(F.col("n_names") > 1).select("ticker", F.lit("two_names").alias("rule"), "names")
    long = companies.where(
        F.col("ticker").isNull()
        | F.col("company_name").isNull()
        | (F.length("ticker") > MAX_TICKER)
        | (F.length("company_name") > MAX_COMPANY_NAME)
        | (F.length("sector") > MAX_SECTOR)
    ).select("ticker", F.lit("null_or_too_long").alias("rule"), F.array("company_name").alias("names"))
    return clash.unionByName(long)


def build_companies_table(raw: DataFrame, sector_map: DataFrame, dest: str | None) -> CompanyBuild:
    """Build the company table from ``raw``; write it to ``dest`` only when no ticker of ``raw`` clashes.

    A table that is there already keeps its companies, and only new ones are added.
    """
    spark = raw.sparkSession
    companies = stored(companies_from_raw(raw, sector_map), "companies")
    clashes = company_violations(companies)
    if dest is None or clashes.limit(1).count() > 0:
        return CompanyBuild(companies, clashes, False, None)
    if latest_version(spark, dest) is None:
        commit_version(companies, dest)
        return CompanyBuild(companies, clashes, True, dest)
    before = read_latest(spark, dest)
    own = before.select("ticker", F.col("company_name").alias("stored_name"))
    renamed = companies.join(own, "ticker").where("company_name <> stored_name").select("ticker", "stored_name", "company_name")
    commit_version(companies.join(own, "ticker", "left_anti"), dest, append=True)
    return CompanyBuild(companies, clashes, True, dest, renamed)


def build_companies(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Company table from the tickers and names in the raw rows, with sector labels.

    It is written below ``root``, beside the companies stored there before,
    only if no company breaks a rule of the company table; the log names those
    that do, and stored companies that have a new name.
    """
    t = FinTables(spark, base_dir)
    table = f"{root or work_dir(spark, 'build_companies')}/companies"
    build = build_companies_table(t.raw_rows, t.sector_map, table)
    if not build.written:
        LOG.warning("company table not written; clashes such as %s", build.clashes.limit(20).collect())
        return build.companies
    if build.renamed is not None and (renamed := build.renamed.limit(20).collect()):
        LOG.warning("stored names kept although the fetch has others, such as %s", renamed)
    return read_latest(spark, table)


# ---------------------------------------------------------------- further fetches


def names_seen(raw: DataFrame) -> DataFrame:
    """``ticker, names``: the distinct company names of each ticker, in order."""
    return raw.select("ticker", "company_name").distinct().groupBy("ticker").agg(F.array_sort(F.collect_list("company_name")).alias("names"))


def add_companies(raw: DataFrame, table: str, load: int) -> int:
    """Register the tickers of ``raw`` that ``table`` lacks, with their name and the number of this load; return how many.

    A ticker with several names in ``raw`` is set aside for good, with a NULL
    name. Tickers registered before stay as they are, so repeating a load
    changes nothing.
    """
    names = names_seen(raw)
    known = read_latest(raw.sparkSession, table).select("ticker")
    name = F.when(F.size("names") == 1, F.col("names")[0])
    new = names.join(known, "ticker", "left_anti").select("ticker", name.alias("company_name"), F.lit(load).alias("first_load"))
    return commit_version(new, table, append=True)[1]


def company_report(table: DataFrame, raw: DataFrame, sector_map: DataFrame) -> DataFrame:
    """Every registered company with its sector and the other names that ``raw`` has for it."""
    other = F.filter(F.coalesce("names", F.array().cast("array<string>")), lambda x: F.col("company_name").isNull() | (x != F.col("company_name")))
    return (
        table.join(sector_map.select("ticker", "sector"), "ticker", "left")
        .join(names_seen(raw), "ticker", "left")
        .select("ticker", "company_name", "sector", "first_load", other.alias("other_names"))
    )


def extend_companies(spark: SparkSession, base_dir: str, root: str | None = None, second_fetch: dt.datetime = SECOND_FETCH) -> DataFrame:
    """Extend the companies of the stored facts by two further fetches; report changed names and companies set aside.

    The raw rows extracted before ``second_fetch`` are the first fetch, all
    others the second. The table lies below ``root``; if it is there already,
    both fetches are added to it again, which changes nothing.
    """
    t = FinTables(spark, base_dir)
    table = f"{root or work_dir(spark, 'extend_companies')}/companies"
    if latest_version(spark, table) is None:
        reported = t.company_list.join(t.stored_facts.select("ticker"), "ticker", "left_semi")
        commit_version(reported.select("ticker", "company_name", F.lit(0).alias("first_load")), table)
    early = F.coalesce(F.col("extracted_at") < F.lit(second_fetch), F.lit(False))
    for load, fetch in enumerate((t.raw_rows.where(early), t.raw_rows.where(~early)), 1):
        added = add_companies(fetch, table, load)
        LOG.info("load %d added %d companies", load, added)
    return company_report(read_latest(spark, table), t.raw_rows, t.sector_map)


# Jobs of this module that take (spark, tables folder) and return a DataFrame.
JOBS = (
    "build_companies",
    "extend_companies",
)
