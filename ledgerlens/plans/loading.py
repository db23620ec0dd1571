"""Loading typed facts and the core-metric dimension from raw statement rows.

The fact load tags each raw row with the statement type of its file, drops
missing amounts (NULL or NaN; zero and negative are real), and sets aside
every row that breaks a rule of the fact table, with the first rule it
breaks. Rules are checked on every row before anything is written:

1. ``null_required``: ticker, line item or period is NULL
2. ``bad_period``: the period is not a real date written exactly yyyy-MM-dd
3. ``infinite_value``
4. ``too_long``: ticker over 10 or line item over 150 characters
5. ``unknown_ticker``: not in the configured company list
6. ``amount_too_large``: more than the 22 whole digits that a fact can hold
7. ``key_conflict``: another row that passed 1-6 has the same fact key
   (ticker, statement type, line item, period) with a different value

Rows equal in key and value load once. Key conflicts are found with one
aggregation per key (min and max value, row count) that combines map-side, so
a key repeated on many rows never lands whole in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import is_infinite, is_missing_value, statement_type_of, strict_date
from ledgerlens.operators.ids import fresh_ids
from ledgerlens.operators.spread import few_of_keys, lookup_join
from ledgerlens.schemas import (
    FACT_KEY,
    FACT_VALUE,
    MAX_LINE_ITEM,
    MAX_METRIC_CATEGORY,
    MAX_TICKER,
)
from ledgerlens.session import work_dir
from ledgerlens.sources.facts import largest_id, read_facts, write_facts
from ledgerlens.sources.intermediate import stored as stored_once
from ledgerlens.sources.tables import FinTables
from ledgerlens.sources.versioned import commit_version, latest_version, read_latest

RAW_COLUMNS = ["line_item", "period", "value", "ticker", "company_name", "source_file", "extracted_at"]


def tag_raw_rows(raw: DataFrame, company_list: DataFrame) -> DataFrame:
    """Raw rows with ``statement_type``, ``period_date`` and ``reason``.

    ``reason`` is ``missing`` for a dropped amount, the first failing rule
    among 1-6 for a quarantined row, and NULL for a load candidate.
    """
    typed = raw.withColumn("statement_type", statement_type_of("source_file")).withColumn(
        "period_date", strict_date("period")
    )
    known = company_list.select("ticker", F.lit(True).alias("_known")).distinct()
    flagged = lookup_join(typed, known, "ticker", ["line_item", "period"], "left")
    reason = (
        F.when(is_missing_value("value"), F.lit("missing"))
        .when(
            F.col("ticker").isNull() | F.col("line_item").isNull() | F.col("period").isNull(),
            F.lit("null_required"),
        )
        .when(F.col("period_date").isNull(), F.lit("bad_period"))
        .when(is_infinite("value"), F.lit("infinite_value"))
        .when(
            (F.length("ticker") > MAX_TICKER) | (F.length("line_item") > MAX_LINE_ITEM), F.lit("too_long")
        )
        .when(F.col("_known").isNull(), F.lit("unknown_ticker"))
        .when(F.col("value").try_cast(FACT_VALUE).isNull(), F.lit("amount_too_large"))
    )
    return flagged.withColumn("reason", reason).drop("_known")


def key_stats(tagged: DataFrame, *more: Column) -> DataFrame:
    """Per fact key of the load candidates: smallest and largest value, row count and the aggregates ``more``."""
    candidates = tagged.where(F.col("reason").isNull())
    return candidates.groupBy("ticker", "statement_type", "line_item", "period_date").agg(
        F.min("value").alias("vmin"), F.max("value").alias("vmax"), F.count("*").alias("n"), *more
    )


def facts_from_stats(stats: DataFrame, *more: str) -> DataFrame:
    """One typed fact per key without conflicting values; amounts rounded to 6 decimals."""
    return stats.where(F.col("vmin") == F.col("vmax")).select(
        "ticker",
        "statement_type",
        "line_item",
        F.col("period_date").alias("period"),
        F.col("vmin").try_cast(FACT_VALUE).alias("value"),
        *more,
    )


def raw_facts(raw: DataFrame, company_list: DataFrame) -> DataFrame:
    """The facts the load would write: ticker, statement_type, line_item, period, value."""
    return facts_from_stats(key_stats(tag_raw_rows(raw, company_list)))


def quarantined_rows(raw: DataFrame, company_list: DataFrame) -> DataFrame:
    """Every raw row the load sets aside, repeats kept, with its first failing rule."""
    tagged = tag_raw_rows(raw, company_list)
    return quarantined(tagged, key_stats(tagged))


def quarantined(tagged: DataFrame, stats: DataFrame, *more: str) -> DataFrame:
    """The rows of ``tagged`` that break a rule, with its columns ``more``; ``stats`` are its ``key_stats``."""
    early = tagged.where(F.col("reason").isNotNull() & (F.col("reason") != "missing"))
    key = ["ticker", "statement_type", "line_item", "period_date"]
    conflicts = stats.where(F.col("vmin") != F.col("vmax")).select(*key)
    late = few_of_keys(tagged.where(F.col("reason").isNull()), conflicts, key).withColumn("reason", F.lit("key_conflict"))
    return early.unionByName(late).select(*RAW_COLUMNS, *more, "reason")


def load_facts(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Load the raw statement rows into the fact table below ``root`` and return its facts.

    Rows that break a rule go to the quarantine table beside it. Without
    ``root`` the run gets tables of its own.
    """
    t = FinTables(spark, base_dir)
    root = root or work_dir(spark, "load_facts")
    load_facts_job(t.raw_rows, t.company_list, f"{root}/facts", f"{root}/quarantine")
    return read_facts(spark, f"{root}/facts").select(*FACT_KEY, "value")


def quarantine_bad_rows(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Write the raw rows that the fact load sets aside, each with the first rule it breaks, and return them."""
    t = FinTables(spark, base_dir)
    table = f"{root or work_dir(spark, 'quarantine_bad_rows')}/quarantine"
    commit_version(quarantined_rows(t.raw_rows, t.company_list), table)
    return read_latest(spark, table)


def accounting(raw: DataFrame, company_list: DataFrame) -> DataFrame:
    """Per statement type: raw rows = dropped + quarantined + loaded + repeats."""
    tagged = tag_raw_rows(raw, company_list)
    return accounted(tagged, key_stats(tagged))


def accounted(tagged: DataFrame, stats: DataFrame) -> DataFrame:
    """The accounting of tagged rows; ``stats`` are their ``key_stats``."""
    per_type = tagged.groupBy("statement_type").agg(
        F.count("*").alias("raw_rows"),
        F.count_if(F.col("reason") == "missing").alias("dropped_missing"),
        F.count_if(F.col("reason").isNotNull() & (F.col("reason") != "missing")).alias("early"),
    )
    conflict = F.col("vmin") != F.col("vmax")
    per_key = stats.groupBy("statement_type").agg(
        F.sum(F.when(conflict, F.col("n")).otherwise(0)).alias("conflicted"),
        F.count_if(~conflict).alias("loaded"),
        F.sum(F.when(~conflict, F.col("n") - 1).otherwise(0)).alias("repeats"),
    )
    zero = F.lit(0).cast("bigint")
    return per_type.join(per_key, "statement_type", "left").select(
        "statement_type",
        "raw_rows",
        "dropped_missing",
        (F.col("early") + F.coalesce("conflicted", zero)).cast("bigint").alias("quarantined"),
        F.coalesce("loaded", zero).cast("bigint").alias("loaded"),
        F.coalesce("repeats", zero).cast("bigint").alias("repeats"),
    )


def load_accounting(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per statement file: raw rows, dropped, quarantined, loaded and repeated rows of the fact load."""
    t = FinTables(spark, base_dir)
    return accounting(t.raw_rows, t.company_list)


# ---------------------------------------------------------------- stored facts


def _same_value(new: Column, stored: Column) -> Column:
    return new.eqNullSafe(stored)


def append_conflicts_of(new_facts: DataFrame, stored: DataFrame) -> DataFrame:
    """New facts whose key is stored with a different value."""
    s = stored.select(*FACT_KEY, F.col("value").alias("stored_value"), F.col("id").alias("stored_id"))
    return (
        new_facts.withColumnRenamed("value", "new_value")
        .join(s, FACT_KEY)
        .where(~_same_value(F.col("new_value"), F.col("stored_value")))
        .select(*FACT_KEY, "new_value", "stored_value", "stored_id")
    )


def append_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw facts whose key is already stored with another value: the clashes that block an append."""
    t = FinTables(spark, base_dir)
    return append_conflicts_of(raw_facts(t.raw_rows, t.company_list), t.stored_facts)


def reconcile(new_facts: DataFrame, stored: DataFrame) -> DataFrame:
    """Per statement type: keys only in the new facts, only stored, equal, different."""
    n = new_facts.select(*FACT_KEY, F.col("value").alias("new_value"), F.lit(True).alias("in_new"))
    s = stored.select(*FACT_KEY, F.col("value").alias("stored_value"), F.lit(True).alias("in_stored"))
    both = n.join(s, FACT_KEY, "full_outer")
    in_new = F.col("in_new").isNotNull()
    in_stored = F.col("in_stored").isNotNull()
    same = _same_value(F.col("new_value"), F.col("stored_value"))
    return both.groupBy("statement_type").agg(
        F.count_if(in_new & ~in_stored).alias("raw_only"),
        F.count_if(~in_new & in_stored).alias("stored_only"),
        F.count_if(in_new & in_stored & same).alias("equal"),
        F.count_if(in_new & in_stored & ~same).alias("different"),
    )


def raw_stored_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per statement type: fact keys only in the raw rows, only stored, equal, or different."""
    t = FinTables(spark, base_dir)
    return reconcile(raw_facts(t.raw_rows, t.company_list), t.stored_facts)


# ---------------------------------------------------------------- core metrics


def core_metric_violations(core_map: DataFrame) -> DataFrame:
    """Rows that break the core-metric table: repeated, NULL or over-long labels."""
    repeats = core_map.groupBy("line_item").count().where("count > 1").select(
        "line_item", F.lit("duplicate_line_item").alias("rule")
    )
    bad = core_map.where(
        F.col("line_item").isNull()
        | F.col("metric_category").isNull()
        | (F.length("line_item") > MAX_LINE_ITEM)
        | (F.length("metric_category") > MAX_METRIC_CATEGORY)
    ).select("line_item", F.lit("null_or_too_long").alias("rule"))
    return repeats.unionByName(bad)


def write_core_metrics(core_map: DataFrame, dest: str) -> DataFrame:
    """Validate the core map and write it; raise without writing when it is invalid."""
    bad = core_metric_violations(core_map)
    if bad.limit(1).count() > 0:
        raise ValueError(f"core metric map rejected: {bad.limit(20).collect()}")
    commit_version(core_map.select("line_item", "metric_category"), dest)
    return core_map


def load_core_metrics(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Validate the core map, write it as the core-metric dimension below ``root`` and return that."""
    table = f"{root or work_dir(spark, 'load_core_metrics')}/core_metrics"
    write_core_metrics(FinTables(spark, base_dir).core_metric_map, table)
    return read_latest(spark, table)


# ---------------------------------------------------------------- writing jobs


@dataclass
class FactLoad:
    """What a fact load produced: all raw rows with their type and reason, facts, quarantined rows, accounting and versions written."""

    tagged: DataFrame
    facts: DataFrame
    quarantine: DataFrame
    accounting: DataFrame
    fact_version: str | None
    quarantine_version: str | None


def load_facts_job(
    raw: DataFrame,
    company_list: DataFrame,
    fact_table: str,
    quarantine_table: str,
    stored: DataFrame | None = None,
) -> FactLoad:
    """Validate every raw row, then append new facts with ids and write the quarantine.

    ``stored`` are the facts loaded before, by default those in ``fact_table``.
    Nothing is written when a new fact's key is already stored (append
    conflict); such a batch raises ``ValueError``. Raw rows are validated once,
    and only the parts of the fact table that hold the batch's companies are read.
    """
    spark = raw.sparkSession
    tagged = stored_once(tag_raw_rows(raw, company_list).select(*RAW_COLUMNS, "statement_type", "period_date", "reason"), "tagged-rows")
    stats = stored_once(key_stats(tagged), "fact-keys")
    facts = facts_from_stats(stats)
    top = largest_id(spark, fact_table) if stored is None else stored
    if stored is None and latest_version(spark, fact_table):
        stored = read_facts(spark, fact_table, of=facts)
    if stored is not None:
        clashes = facts.join(stored.select(*FACT_KEY), FACT_KEY, "left_semi")
        if clashes.limit(1).count() > 0:
            raise ValueError(f"append rejected, keys already stored: {clashes.limit(20).collect()}")
    quarantine = quarantined(tagged, stats)
    q_version, _ = commit_version(quarantine, quarantine_table, append=True)
    stamped = fresh_ids(facts, top, FACT_KEY).withColumn("loaded_at", F.current_timestamp())
    f_version = write_facts(stamped, fact_table, append=True)
    return FactLoad(tagged, facts, quarantine, stored_once(accounted(tagged, stats), "load-accounting"), f_version, q_version)


# Jobs of this module that take (spark, tables folder) and return a DataFrame.
JOBS = (
    "load_facts",
    "quarantine_bad_rows",
    "load_accounting",
    "append_conflicts",
    "raw_stored_reconciliation",
    "load_core_metrics",
)
