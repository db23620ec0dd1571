"""Line-item coverage audit of the raw statement files.

Before facts are compared across companies we need to know which line items
every company in a file reports (safe to compare), which only some report
(sector-specific), and whether the metrics a dashboard anchors on exist under
the expected names. Every raw row counts, including rows whose value is
missing, so an item reported only as blanks still counts as present.

Coverage is computed with counts over distinct (file, item, ticker) triples;
ticker lists are built only where the output needs them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import statement_type_of
from ledgerlens.session import checkpoint_root
from ledgerlens.schemas import STATEMENT_TYPES
from ledgerlens.sources.tables import FinTables

#: Companies that one task writes into lists of missing ones.
LISTED_PER_TASK = 20_000_000


def typed_rows(raw: DataFrame) -> DataFrame:
    """Raw rows with the statement type their file implies."""
    return raw.withColumn("statement_type", statement_type_of("source_file"))


def coverage_counts(raw: DataFrame) -> DataFrame:
    """Raw rows per (statement_type, line_item, ticker), NULL labels included.

    Every audit measure derives from this table, which is far smaller than
    the raw rows (periods and repeats fold away map-side). It is computed
    once per job and read from the checkpoint by every later step, so the
    raw table is scanned once.
    """
    checkpoint_root(raw.sparkSession)
    return (
        typed_rows(raw)
        .groupBy("statement_type", "line_item", "ticker")
        .agg(F.count("*").alias("n_rows"))
        .checkpoint()
    )


def file_stats(counts: DataFrame) -> DataFrame:
    """Rows and distinct companies per statement file, repeats and blank labels included."""
    return counts.groupBy("statement_type").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"), F.countDistinct("ticker").alias("n_companies")
    )


def holders(counts: DataFrame) -> DataFrame:
    """Distinct (statement_type, line_item, ticker) for non-NULL labels."""
    return counts.where(F.col("line_item").isNotNull()).select("statement_type", "line_item", "ticker")


def item_coverage(counts: DataFrame) -> DataFrame:
    """Per file and line item: holder count and whether every company of the file holds it."""
    per_item = holders(counts).groupBy("statement_type", "line_item").agg(F.count("*").alias("n_holders"))
    stats = file_stats(counts).select("statement_type", F.col("n_companies").alias("file_companies"))
    return per_item.join(stats, "statement_type").withColumn(
        "is_shared", F.col("n_holders") == F.col("file_companies")
    )


def audit_file_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file: rows, companies, shared and partial line items."""
    return file_summary(coverage_counts(FinTables(spark, base_dir).raw_rows))


def file_summary(counts: DataFrame) -> DataFrame:
    """The summary of each file whose rows ``counts`` holds."""
    kinds = item_coverage(counts).groupBy("statement_type").agg(
        F.count_if("is_shared").alias("shared_items"), F.count_if(~F.col("is_shared")).alias("partial_items")
    )
    return (
        file_stats(counts)
        .join(kinds, "statement_type", "left")
        .select(
            "statement_type",
            "n_rows",
            "n_companies",
            F.coalesce("shared_items", F.lit(0)).alias("shared_items"),
            F.coalesce("partial_items", F.lit(0)).alias("partial_items"),
        )
    )


def line_item_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file and line item: the companies that report it and whether all do."""
    counts = coverage_counts(FinTables(spark, base_dir).raw_rows)
    lists = holders(counts).groupBy("statement_type", "line_item").agg(
        F.count("*").alias("n_companies"), F.array_sort(F.collect_list("ticker")).alias("tickers")
    )
    stats = file_stats(counts).select("statement_type", F.col("n_companies").alias("file_companies"))
    return lists.join(stats, "statement_type").select(
        "statement_type",
        "line_item",
        "n_companies",
        "tickers",
        (F.col("n_companies") == F.col("file_companies")).alias("is_shared"),
    )


def rarest_partial_items(spark: SparkSession, base_dir: str, k: int = 15) -> DataFrame:
    """Per file, the ``k`` partial items held by the fewest companies, with their holders.

    The per-file top-k runs as a window group limit, so each task keeps only
    its own first ``k`` rows per file before the shuffle.
    """
    counts = coverage_counts(FinTables(spark, base_dir).raw_rows)
    partial = item_coverage(counts).where(~F.col("is_shared"))
    order = Window.partitionBy("statement_type").orderBy("n_holders", "line_item")
    top = partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    lists = (
        holders(counts)
        .join(top.select("statement_type", "line_item"), ["statement_type", "line_item"], "left_semi")
        .groupBy("statement_type", "line_item")
        .agg(F.array_sort(F.collect_list("ticker")).alias("tickers"))
    )
    return top.join(lists, ["statement_type", "line_item"]).select(
        "statement_type",
        F.col("rank").cast("int").alias("rank"),
        "line_item",
        F.col("n_holders").alias("n_companies"),
        "tickers",
    )


def term_matches(items: DataFrame, terms: DataFrame) -> DataFrame:
    """(statement_type, line_item, term) where the lower-cased label contains the term.

    Every piece of a label that is as long as some term is looked up among the
    terms, so no term is compared with every label.
    """
    # Distinct lengths of terms; a label's pieces can have no others.
    lengths = sorted(r[0] for r in terms.select(F.length("term")).distinct().collect())
    if not lengths:
        return items.select("statement_type", "line_item", F.lit("").alias("term")).where("false")
    pieces = (
        items.withColumn("_text", F.lower("line_item"))
        .withColumn("_len", F.explode(F.array(*map(F.lit, lengths))))
        .where(F.length("_text") >= F.col("_len"))
        .withColumn("_pos", F.explode(F.sequence(F.lit(1), F.length("_text") - F.col("_len") + 1)))
        .select("statement_type", "line_item", F.substring("_text", F.col("_pos"), F.col("_len")).alias("term"))
    )
    return pieces.join(terms.select("term"), "term").select("statement_type", "line_item", "term").distinct()


def core_term_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each audit term against each file: matching labels and the companies lacking each."""
    t = FinTables(spark, base_dir)
    counts = coverage_counts(t.raw_rows)
    terms = t.audit_terms.select("term").where(F.col("term").isNotNull()).distinct()
    held = holders(counts)
    items = held.select("statement_type", "line_item").distinct()
    matches = term_matches(items, terms).select("statement_type", "term", "line_item").checkpoint()
    # One sorted list of companies per file, from which the holders of each match are taken away.
    companies = counts.select("statement_type", "ticker").distinct().groupBy("statement_type").agg(
        F.array_sort(F.collect_list("ticker")).alias("companies")
    )
    matched = matches.select("statement_type", "line_item").distinct()
    holding = held.join(matched, ["statement_type", "line_item"]).groupBy("statement_type", "line_item").agg(
        F.collect_list("ticker").alias("holding")
    )
    # The lists of missing companies are far larger than what they are made from, so their number and length decide the number of tasks.
    n_lists, longest = matches.count(), companies.agg(F.max(F.size("companies"))).first()[0] or 0
    tasks = 1 + n_lists * longest // LISTED_PER_TASK
    found = (
        matches.join(holding, ["statement_type", "line_item"])
        .repartition(tasks, "statement_type", "term", "line_item")
        .join(F.broadcast(companies), "statement_type")  # a row per file
        .select(
            "statement_type",
            "term",
            "line_item",
            F.array_except("companies", "holding").alias("missing_tickers"),
            F.when(F.size("holding") == F.size("companies"), F.lit("ALL")).otherwise(F.lit("MISSING")).alias("status"),
        )
    )
    present = counts.select("statement_type").where(F.col("statement_type").isNotNull()).distinct()
    grid = terms.withColumn("statement_type", F.explode(F.array(*[F.lit(s) for s in STATEMENT_TYPES])))
    grid = grid.join(present, "statement_type", "left_semi")
    not_found = grid.join(matches.select("statement_type", "term").distinct(), ["statement_type", "term"], "left_anti")
    return found.unionByName(
        not_found.select(
            "statement_type",
            "term",
            F.lit(None).cast("string").alias("line_item"),
            F.lit(None).cast("array<string>").alias("missing_tickers"),
            F.lit("NOT_FOUND").alias("status"),
        )
    )


# Jobs of this module that take (spark, tables folder) and return a DataFrame.
JOBS = (
    "audit_file_summary",
    "line_item_coverage",
    "rarest_partial_items",
    "core_term_search",
)
