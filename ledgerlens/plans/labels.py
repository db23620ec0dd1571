"""Standard line items behind odd labels.

Some companies report under local-language or misspelt labels, so their figures
miss the reports. Where the same company has the same figure for the same period
under a stored line item, the odd label most likely means that item. The
standardized load replaces such labels before it checks the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import is_infinite, is_missing_value, normalize_label, statement_type_of, strict_date
from ledgerlens.operators.ids import fresh_ids
from ledgerlens.operators.spread import lookup_join
from ledgerlens.plans.loading import facts_from_stats, key_stats, quarantined, tag_raw_rows
from ledgerlens.schemas import FACT_KEY, FACT_VALUE
from ledgerlens.session import work_dir
from ledgerlens.sources.facts import write_facts
from ledgerlens.sources.intermediate import stored as stored_once
from ledgerlens.sources.tables import FinTables
from ledgerlens.sources.versioned import commit_version, read_latest

LABEL = ["statement_type", "line_item"]

#: Equal figures that a suggested label needs before the load uses it. One alone may be chance.
MIN_MATCHES = 2


def suggest_standard_labels(raw: DataFrame, stored: DataFrame, core_metric_map: DataFrame) -> DataFrame:
    """Each raw label that no stored fact has, with the stored item whose figures it repeats most often.

    ``n_matches`` of the label's ``n_pairs`` companies and periods have equal
    figures; labels without any are left out. Zeros are not compared, since
    they agree by chance.
    """
    usable = ~is_missing_value("value") & ~is_infinite("value") & (F.col("value") != 0)
    cells = (
        raw.where(F.col("line_item").isNotNull() & usable)
        .select(
            statement_type_of("source_file").alias("statement_type"),
            "line_item",
            "ticker",
            strict_date("period").alias("period"),
            F.col("value").try_cast(FACT_VALUE).alias("value"),
        )
        .where(F.col("period").isNotNull())
        .distinct()
    )
    odd = cells.join(stored.select(*LABEL).distinct(), LABEL, "left_anti")
    figures = stored.select("ticker", "statement_type", "period", "value", F.col("line_item").alias("standard_label"))
    # The figure is part of the join key, so a company's rows spread over many tasks.
    matches = (
        odd.join(figures, ["ticker", "statement_type", "period", "value"])
        .select(*LABEL, "standard_label", "ticker", "period")
        .distinct()
        .groupBy(*LABEL, "standard_label")
        .agg(F.count("*").alias("n_matches"))
    )
    best = matches.groupBy(*LABEL).agg(F.min(F.struct((-F.col("n_matches")).alias("fewer"), "standard_label")).alias("best")).select(
        *LABEL, F.col("best.standard_label").alias("standard_label"), (-F.col("best.fewer")).alias("n_matches")
    )
    pairs = odd.select(*LABEL, "ticker", "period").distinct().groupBy(*LABEL).agg(F.count("*").alias("n_pairs"))
    core = core_metric_map.select(F.col("line_item").alias("standard_label"), "metric_category")
    return (
        best.join(pairs, LABEL)
        .join(core, "standard_label", "left")
        .select(*LABEL, "standard_label", "metric_category", "n_matches", "n_pairs")
    )


def standard_label_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The standard line item that each odd or local-language raw label most likely stands for."""
    t = FinTables(spark, base_dir)
    return suggest_standard_labels(t.raw_rows, t.stored_facts, t.core_metric_map)


def standard_labels(raw: DataFrame, stored: DataFrame, core_metric_map: DataFrame, min_matches: int = MIN_MATCHES) -> DataFrame:
    """``statement_type, line_item, standard_label`` for every raw label.

    A stored label stands for itself. Any other becomes the stored label that
    differs only in case or white space, else the one whose figures it repeats
    at least ``min_matches`` times, else it stays.
    """
    labels = raw.select(statement_type_of("source_file").alias("statement_type"), "line_item").where("line_item IS NOT NULL").distinct()
    known = stored.select(*LABEL).distinct()
    spelling = known.groupBy("statement_type", normalize_label("line_item").alias("spelling")).agg(F.min("line_item").alias("same_spelling"))
    same_figures = suggest_standard_labels(raw, stored, core_metric_map).where(F.col("n_matches") >= min_matches)
    return (
        labels.join(known.withColumn("known", F.lit(True)), LABEL, "left")
        .withColumn("spelling", normalize_label("line_item"))
        .join(spelling, ["statement_type", "spelling"], "left")
        .join(same_figures.select(*LABEL, F.col("standard_label").alias("same_figures")), LABEL, "left")
        .select(*LABEL, F.when(F.col("known"), F.col("line_item")).otherwise(F.coalesce("same_spelling", "same_figures", "line_item")).alias("standard_label"))
    )


def relabelled(raw: DataFrame, labels: DataFrame) -> DataFrame:
    """Raw rows under their standard labels, with the original one as ``raw_label``."""
    changed = labels.where("standard_label <> line_item").select(F.struct(*LABEL).alias("label"), "standard_label")
    typed = raw.withColumn("label", F.struct(statement_type_of("source_file").alias("statement_type"), "line_item"))
    # A common label's rows are never gathered in one task.
    return (
        lookup_join(typed, changed, "label", ["ticker", "period"], "left")
        .withColumns({"raw_label": F.col("line_item"), "line_item": F.coalesce("standard_label", "line_item")})
        .drop("label", "standard_label")
    )


def standardize_line_items(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Load the raw facts under standard labels; return them with the labels that they had.

    The rules of the fact load hold for the new labels, so two labels of one
    item with different figures are a conflict. The label map, the facts and
    the rows set aside are written below ``root`` and replace those of earlier runs.
    """
    t = FinTables(spark, base_dir)
    root = root or work_dir(spark, "standardize_line_items")
    commit_version(standard_labels(t.raw_rows, t.stored_facts, t.core_metric_map), f"{root}/labels")
    rows = relabelled(t.raw_rows, read_latest(spark, f"{root}/labels"))
    tagged = stored_once(tag_raw_rows(rows, t.company_list), "relabelled-rows")
    stats = stored_once(key_stats(tagged, F.array_sort(F.collect_set("raw_label")).alias("raw_labels")), "relabelled-keys")
    commit_version(quarantined(tagged, stats, "raw_label"), f"{root}/quarantine")
    facts = facts_from_stats(stats, "raw_labels")
    write_facts(fresh_ids(facts.drop("raw_labels"), None, FACT_KEY).withColumn("loaded_at", F.current_timestamp()), f"{root}/facts")
    core = t.core_metric_map.select("line_item", "metric_category")
    return facts.join(core, "line_item", "left").select(*FACT_KEY, "value", "metric_category", "raw_labels")


# Jobs of this module that take (spark, tables folder) and return a DataFrame.
JOBS = (
    "standard_label_suggestions",
    "standardize_line_items",
)
