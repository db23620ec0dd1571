"""Grouping near-identical labels and near-identical companies.

* ``label_similarity_groups``: raw labels whose normalised spellings are
  within two edits of each other (both at least eight characters), chained
  transitively, so items that should compare as one are found together.
* ``peer_company_groups``: companies whose sets of reported (statement type,
  line item) pairs have Jaccard similarity of at least 0.9, chained
  transitively, as peer sets for comparison.

Both find their links with exact signature joins (deletion variants, segments
of sets) instead of comparing every pair, and group with distributed
connected components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import normalize_label
from ledgerlens.operators.components import connected_components
from ledgerlens.operators.similarity import edit_distance_pairs, jaccard_pairs
from ledgerlens.plans import reports
from ledgerlens.session import checkpoint_root
from ledgerlens.sources.tables import FinTables


def group_members(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``node, component, group_size`` for nodes linked by ``links`` (``a``, ``b``)."""
    components = connected_components(nodes, links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    sizes = components.groupBy("component").agg(F.count("*").alias("group_size"))
    return components.join(sizes, "component")


def similar_label_groups(raw: DataFrame, max_distance: int = 2, min_length: int = 8) -> DataFrame:
    """Each distinct raw label with its normalised form and its near-spelling group."""
    labels = (
        raw.where(F.col("line_item").isNotNull())
        .select("line_item")
        .distinct()
        .withColumn("normalized", normalize_label("line_item"))
    )
    # The label vocabulary is small next to the raw rows and is read by every
    # later step, so it is computed once.
    labels = labels.checkpoint()
    nodes = labels.select(F.col("normalized").alias("node")).distinct()
    long = nodes.where(F.length("node") >= min_length)
    links = edit_distance_pairs(long, "node", max_distance)
    groups = group_members(nodes, links)
    return labels.join(groups, labels["normalized"] == groups["node"]).select(
        "line_item", "normalized", F.col("component").alias("group_label"), "group_size"
    )


def label_similarity_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw labels grouped with their near spellings (edit distance at most 2, chained)."""
    checkpoint_root(spark)
    return similar_label_groups(FinTables(spark, base_dir).raw_rows)


def peer_groups(facts: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Each company with its peer group (Jaccard similarity of item sets at least ``threshold``, chained)."""
    items = facts.select("ticker", F.struct("statement_type", "line_item").alias("item")).distinct()
    # One row per company and item, far fewer than facts and read by every later step.
    items = items.checkpoint()
    sizes = items.groupBy("ticker").agg(F.count("*").alias("n_items"))
    # Companies with the same items are linked to the first of them, which alone is compared with others.
    same = items.groupBy("ticker").agg(F.sha2(F.to_json(F.array_sort(F.collect_list("item"))), 256).alias("items"))
    copies = same.join(same.groupBy("items").agg(F.min("ticker").alias("first")), "items").select(F.col("first").alias("a"), F.col("ticker").alias("b"))
    copies = copies.checkpoint()
    firsts = items.join(copies.where("a = b").select(F.col("a").alias("ticker")), "ticker", "left_semi")
    links = jaccard_pairs(firsts, "ticker", "item", threshold).select("a", "b").unionByName(copies.where("a <> b"))
    groups = group_members(sizes.select(F.col("ticker").alias("node")), links)
    return sizes.join(groups, sizes["ticker"] == groups["node"]).select(
        "ticker", F.col("component").alias("group_id"), "group_size", "n_items"
    )


def peer_company_groups(spark: SparkSession, base_dir: str, threshold: float = 0.9) -> DataFrame:
    """Companies grouped with peers whose reported item sets are at least 90% alike."""
    checkpoint_root(spark)
    return peer_groups(FinTables(spark, base_dir).stored_facts, threshold)


RATIOS = ["roa", "roe", "debt_to_equity", "opex_ratio"]


def peer_group_ratios(spark: SparkSession, base_dir: str, threshold: float = 0.9) -> DataFrame:
    """Median yearly ratios per peer group, to compare a company with companies reporting alike.

    Peer groups are those of ``peer_company_groups``; the ratios are those of
    ``financial_ratios``. Medians come from a mergeable quantile sketch, so a
    large group is never gathered in one task.
    """
    checkpoint_root(spark)
    t = FinTables(spark, base_dir)
    groups = peer_groups(t.stored_facts, threshold).select("ticker", "group_id")
    ratios = reports.financial_ratios(spark, base_dir)
    medians = [F.percentile_approx(c, 0.5, 10000).alias(f"{c}_median") for c in RATIOS]
    return (
        ratios.join(groups, "ticker")
        .groupBy("group_id", "period_year")
        .agg(F.count("*").alias("n_companies"), *medians)
    )


# Jobs of this module that take (spark, tables folder) and return a DataFrame.
JOBS = (
    "label_similarity_groups",
    "peer_company_groups",
    "peer_group_ratios",
)
