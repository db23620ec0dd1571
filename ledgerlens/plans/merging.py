"""Adding new fetches to the stored fact table: guarded append and restatement merge.

Both compare a batch with the stored table by fact key (ticker, statement
type, line item, period) with one full or inner join on that key; values
compare after rounding the batch amount to the stored six decimals.

* ``incremental_fact_append`` never changes a stored fact: an unchanged fact
  is skipped, a changed one is a conflict, and any conflict rejects the whole
  batch before anything is written.
* ``restatement_merge`` lets the latest raw figure replace the stored one and
  writes the merged table as one new version, so readers never see a mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import strict_date
from ledgerlens.operators.ids import fresh_ids
from ledgerlens.operators.view import core_facts
from ledgerlens.plans.extract import extract_rows
from ledgerlens.plans.loading import tag_raw_rows
from ledgerlens.schemas import FACT_KEY, FACT_VALUE
from ledgerlens.session import work_dir
from ledgerlens.sources.facts import largest_id, read_facts, write_facts
from ledgerlens.sources.intermediate import stored as stored_once
from ledgerlens.sources.tables import FinTables
from ledgerlens.sources.versioned import latest_version


def landed_batch(landed: DataFrame, company_list: DataFrame) -> DataFrame:
    """Cells of passing companies with a value and a strict yyyy-MM-dd period."""
    rows = extract_rows(landed, company_list)
    return rows.where(F.col("value").isNotNull()).withColumn("period", strict_date("period")).where(
        F.col("period").isNotNull()
    )


def append_actions(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Per distinct batch key: batch_conflict, conflict, skip or append."""
    per_key = batch.groupBy(*FACT_KEY).agg(
        F.min("value").alias("vmin"), F.max("value").alias("vmax")
    )
    s = stored.select(*FACT_KEY, F.col("value").alias("stored_value"), F.lit(True).alias("_stored"))
    joined = per_key.join(s, FACT_KEY, "left").withColumn("value", F.col("vmin").try_cast(FACT_VALUE))
    in_stored = F.col("_stored").isNotNull()
    action = (
        F.when(F.col("vmin") != F.col("vmax"), F.lit("batch_conflict"))
        .when(in_stored & ~F.col("value").eqNullSafe(F.col("stored_value")), F.lit("conflict"))
        .when(in_stored, F.lit("skip"))
        .otherwise(F.lit("append"))
    )
    return joined.select(
        *FACT_KEY,
        F.when(F.col("vmin") != F.col("vmax"), F.lit(None).cast(FACT_VALUE)).otherwise(F.col("value")).alias("value"),
        "stored_value",
        action.alias("action"),
    )


def continued(stored: DataFrame, table: str, batch: DataFrame) -> DataFrame:
    """The stored facts with those that earlier runs added to ``table`` for the companies of ``batch``."""
    spark = stored.sparkSession
    return stored.unionByName(read_facts(spark, table, of=batch)) if latest_version(spark, table) else stored


def incremental_fact_append(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Append the latest landed batch to the stored facts and return what became of each key.

    New facts go to the fact table below ``root``, which continues the stored
    facts; any conflict keeps the whole batch out.
    """
    t = FinTables(spark, base_dir)
    table = f"{root or work_dir(spark, 'incremental_fact_append')}/facts"
    batch = stored_once(landed_batch(t.landed, t.company_list), "landed-batch")
    stored = continued(t.stored_facts, table, batch)
    actions = stored_once(append_actions(batch, stored), "append-actions")
    append_batch(actions, stored, table)
    return actions


def append_batch(actions: DataFrame, stored: DataFrame, fact_table: str) -> bool:
    """Append the batch's new facts to ``fact_table`` unless any key conflicts.

    The stored rows and ids stay unchanged. A rerun after a stop sees the
    already appended facts as stored and skips them, so each key lands once.
    Returns whether the batch was accepted.
    """
    if actions.where(F.col("action").isin("conflict", "batch_conflict")).limit(1).count() > 0:
        return False
    append_new(actions.where(F.col("action") == "append"), stored, fact_table)
    return True


def append_new(facts: DataFrame, stored: DataFrame, fact_table: str) -> None:
    """Add facts with new keys to ``fact_table``, with ids above all of ``stored`` and the table."""
    # ``stored`` may lack companies that the batch does not touch, whose ids are in the table's log.
    top = max(stored.agg(F.max("id")).first()[0] or 0, largest_id(stored.sparkSession, fact_table))
    new = fresh_ids(facts.select(*FACT_KEY, "value"), top, FACT_KEY)
    write_facts(new.withColumn("loaded_at", F.current_timestamp()), fact_table, append=True)


def latest_raw_values(raw: DataFrame, company_list: DataFrame) -> DataFrame:
    """Per key of valid raw rows, the value of the latest extraction (NULL when those disagree).

    Two hash aggregations, both combined map-side: per (key, extraction time)
    the smallest and largest value, then per key the pair at the latest time
    (unique at that level, so ``max_by`` is deterministic).
    """
    key = ["ticker", "statement_type", "line_item", "period_date"]
    tagged = tag_raw_rows(raw, company_list).where(F.col("reason").isNull())
    per_time = tagged.groupBy(*key, "extracted_at").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    per_key = per_time.groupBy(*key).agg(
        F.max_by("lo", "extracted_at").alias("lo"), F.max_by("hi", "extracted_at").alias("hi")
    )
    agree = F.col("lo") == F.col("hi")
    return per_key.select(
        "ticker",
        "statement_type",
        "line_item",
        F.col("period_date").alias("period"),
        F.when(agree, F.col("hi").try_cast(FACT_VALUE)).alias("raw_value"),
        agree.alias("has_raw"),
    )


def beside_latest(stored: DataFrame, raw: DataFrame, company_list: DataFrame) -> DataFrame:
    """Every key of ``stored`` or ``raw`` with its ``stored_value`` and latest ``raw_value``, NULL where it has none."""
    latest = latest_raw_values(raw, company_list).where("has_raw").drop("has_raw")
    return stored.select("id", *FACT_KEY, F.col("value").alias("stored_value"), "loaded_at").join(latest, FACT_KEY, "full_outer")


def merge_restatements(raw: DataFrame, company_list: DataFrame, stored: DataFrame) -> DataFrame:
    """The stored table with restated raw values applied and new raw keys added.

    ``loaded_at`` is NULL where the figure is new or restated.
    """
    both = beside_latest(stored, raw, company_list)
    changed = F.col("raw_value").isNotNull() & ~F.col("raw_value").eqNullSafe(F.col("stored_value"))
    origin = F.when(F.col("id").isNull(), "new").when(changed, "updated").otherwise("stored")
    merged = both.select(
        "id",
        *FACT_KEY,
        F.coalesce("raw_value", "stored_value").alias("value"),
        origin.alias("origin"),
        F.when(~changed, F.col("loaded_at")).alias("loaded_at"),
    )
    merged = stored_once(merged, "merged-facts")
    added = fresh_ids(merged.where("id IS NULL").drop("id"), stored, FACT_KEY)
    return merged.where("id IS NOT NULL").unionByName(added)


def restatement_merge(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Write the stored facts with restated raw figures and new keys as a fact table below ``root``; return its rows.

    ``origin`` says which rows changed.
    """
    t = FinTables(spark, base_dir)
    merged = merge_restatements(t.raw_rows, t.company_list, t.stored_facts)
    write_merged(merged, f"{root or work_dir(spark, 'restatement_merge')}/facts")
    return merged.drop("loaded_at")


def write_merged(merged: DataFrame, fact_root: str) -> str:
    """Write the merged table as one new version of ``fact_root`` (atomic for readers)."""
    loaded_at = F.coalesce("loaded_at", F.current_timestamp()).alias("loaded_at")
    return write_facts(merged.select("id", *FACT_KEY, "value", loaded_at), fact_root)


def changed_core_figures(raw: DataFrame, company_list: DataFrame, stored: DataFrame, core_metric_map: DataFrame) -> DataFrame:
    """Yearly core figures per company that differ once restated and new raw values are merged into ``stored``."""
    core = core_metric_map.select("line_item")
    # Only core items matter here, a few percent of all rows.
    both = beside_latest(stored.join(core, "line_item", "left_semi"), raw.join(core, "line_item", "left_semi"), company_list)
    sums = core_facts(both, company_list, core_metric_map).groupBy("ticker", "year", "metric_category").agg(
        F.sum("stored_value").alias("stored_value"), F.sum(F.coalesce("raw_value", "stored_value")).alias("merged_value")
    )
    change = (F.col("merged_value") - F.col("stored_value")).cast("decimal(38,6)")
    return sums.where(~F.col("stored_value").eqNullSafe(F.col("merged_value"))).withColumn("change", change)


def restatement_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a restatement merge would change in the yearly core figures of the reports; nothing is written."""
    t = FinTables(spark, base_dir)
    return changed_core_figures(t.raw_rows, t.company_list, t.stored_facts, t.core_metric_map)


# Jobs of this module that take (spark, tables folder) and return a DataFrame.
JOBS = (
    "incremental_fact_append",
    "restatement_merge",
    "restatement_impact",
)
