"""Mixing document sources to target numbers of words.

Every document gets a rate, the expected number of its copies in the mix. Of
all rates that give each source its target, entropy balancing takes those
closest to one copy each in relative entropy. The dual of that problem has one
multiplier per source and is convex; rates are exponential in the multiplier
times the document's size, up to the most copies allowed. Newton's method finds
all multipliers at once, each iteration being one aggregation over the distinct
sizes of each source.

Rates become whole copies by systematic rounding: documents line up by size,
and a document gets a copy for every whole number that the running sum of rates
passes. Sources thus miss their targets by less than one long document; the best
of several starting points and a last change of single copies bring them closer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Starting points of the running sum that are tried for each source.
STARTS = 32
#: Parts in which documents of one source and size are numbered.
PARTS = 1024
#: Rates are multiples of this, so that their sums are exact.
UNIT = 2.0**-20
NEWTON_ROUNDS = 60
#: Single copies per source that may be added or removed at the end; they matter for sources of few documents.
CORRECTIONS = 2


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """``source, source_size, mean_size, target`` from a table of ``source, size, n`` (documents of that size).

    Sources in code point order, null last, take ``weights`` in turn and share
    ``share`` times all words by them. No target exceeds ``most`` times its
    source; what is cut off goes to the others by weight. There is one row per
    source, so the sources are ranked in one task.
    """
    everything, ranked = Window.partitionBy(), Window.orderBy(F.asc_nulls_last("source"))
    place = (F.row_number().over(ranked) - 1) % len(weights)
    sources = (
        sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"), F.sum("n").alias("n_docs"))
        .withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place + 1).cast("int")))
        .withColumn("limit", most * F.col("source_size"))
        .withColumn("wanted", share * F.sum("source_size").over(everything))
    )
    # Sources reach their limits in the order of limit per weight.
    fullest = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    before, after = fullest.rowsBetween(Window.unboundedPreceding, -1), fullest.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("wanted") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    full = F.col("full")
    rest = F.col("wanted") - F.sum(F.when(full, F.col("limit")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).over(everything)
    return sources.withColumn("full", F.col("weight") * level >= F.col("limit")).select(
        "source",
        "source_size",
        F.greatest(F.col("source_size") / F.col("n_docs"), F.lit(1.0)).alias("mean_size"),
        F.when(full, F.col("limit")).otherwise(F.col("weight") * rest / open_weight).alias("target"),
    )


def balanced_multipliers(sizes: DataFrame, targets: DataFrame, most: float) -> DataFrame:
    """``targets`` with the ``multiplier`` of each source, found by guarded Newton iterations."""
    state = targets.select(
        "*", F.lit(0.0).alias("multiplier"), F.lit(-1e4).alias("low"), F.lit(1e4).alias("high"), F.lit(False).alias("done")
    )
    for _ in range(NEWTON_ROUNDS):
        state = stored(state, "mixing-multipliers")
        if not state.where("NOT done").limit(1).count():
            break
        joined = state.join(sizes, F.expr("source <=> cell_source"))
        rate = tilted_rate(most)
        words = F.col("n") * F.col("size") * rate
        slope = F.when(rate < most, words * F.col("size") / F.col("mean_size")).otherwise(0.0)
        sums = joined.groupBy(*state.columns).agg(F.sum(words).alias("words"), F.sum(slope).alias("slope"))
        gap = F.col("words") - F.col("target")
        sums = sums.withColumn("low", F.when(gap < 0, F.col("multiplier")).otherwise(F.col("low"))).withColumn(
            "high", F.when(gap > 0, F.col("multiplier")).otherwise(F.col("high"))
        )
        newton = F.col("multiplier") - gap / F.col("slope")
        inside = (F.col("slope") > 0) & (newton > F.col("low")) & (newton < F.col("high"))
        close = (F.abs(gap) <= 1e-6 * F.col("target")) | (F.col("high") - F.col("low") < 1e-9)
        state = sums.select(
            *targets.columns,
            F.when(close, F.col("multiplier")).when(inside, newton).otherwise((F.col("low") + F.col("high")) / 2).alias("multiplier"),
            "low",
            "high",
            close.alias("done"),
        )
    return state.select(*targets.columns, "multiplier")


def tilted_rate(most: float) -> Column:
    """Copies per document of a given size; at a full source every document has the most copies."""
    tilt = F.exp(F.least(F.col("multiplier") * F.col("size") / F.col("mean_size"), F.lit(50.0)))
    return F.when(F.col("target") >= most * F.col("source_size"), F.lit(most)).otherwise(F.least(tilt, F.lit(most)))


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: int = 2
) -> DataFrame:
    """``doc_id, size, source_size, target, copies`` of every document.

    ``size`` counts the words of the whole text (0 for null), ``copies`` says
    how often the mix takes the document. Documents without a source form a
    source of their own; wordless ones count for nothing and get the copies of
    the smallest size. The same documents always give the same mix.
    """
    rows = stored(
        docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
        "mixing-sizes",
    )
    cells = stored(rows.groupBy("source", "size").agg(F.count("*").alias("n")), "mixing-cells")
    keyed = cells.withColumnRenamed("source", "cell_source")
    sources = balanced_multipliers(keyed, source_targets(cells, weights, share, most), most)

    by_size = Window.partitionBy("cell_source").orderBy("size")
    rate = F.floor(tilted_rate(most) / UNIT) * UNIT
    rated = keyed.join(sources, F.expr("source <=> cell_source")).withColumn("rate", rate)
    through = F.sum(F.col("n") * F.col("rate")).over(by_size)
    rated = stored(rated.withColumn("before", through - F.col("n") * F.col("rate")), "mixing-rates")

    def taken(start: float) -> Column:
        copies = F.floor(F.col("before") + F.col("n") * F.col("rate") + start) - F.floor(F.col("before") + start)
        return F.abs(F.sum(copies * F.col("size")) - F.first("target"))

    tries = [F.struct(taken(k / STARTS).alias("miss"), F.lit(k / STARTS).alias("start")) for k in range(STARTS)]
    starts = rated.groupBy(F.col("cell_source").alias("start_source")).agg(F.array_min(F.array(*tries))["start"].alias("start"))
    rated = rated.join(starts, F.expr("cell_source <=> start_source"))

    # Number the documents of each source and size; parts keep a common size from being one task.
    parted = rows.withColumn("part", F.expr(f"pmod(xxhash64(doc_id), {PARTS})"))
    counts = parted.groupBy("source", "size", "part").agg(F.count("*").alias("n_part"))
    earlier = F.sum("n_part").over(Window.partitionBy("source", "size").orderBy("part")) - F.col("n_part")
    offsets = counts.select(F.col("source").alias("o_source"), F.col("size").alias("o_size"), F.col("part").alias("o_part"), earlier.alias("offset"))
    placed = parted.withColumn("place", F.row_number().over(Window.partitionBy("source", "size", "part").orderBy("doc_id")))
    numbered = placed.join(offsets, F.expr("source <=> o_source AND size = o_size AND part = o_part")).select(
        "doc_id", F.col("source").alias("d_source"), F.col("size").alias("d_size"), (F.col("place") + F.col("offset")).alias("place")
    )
    passed = [F.floor(F.col("before") + p * F.col("rate") + F.col("start")) for p in (F.col("place"), F.col("place") - 1)]
    mixed = numbered.join(rated, F.expr("d_source <=> cell_source AND d_size = size")).select(
        "doc_id", "d_source", "size", "source_size", "target", (passed[0] - passed[1]).alias("copies")
    )
    for _ in range(CORRECTIONS):
        mixed = corrected(stored(mixed, "mixing-copies"), most)
    return mixed.select("doc_id", "size", "source_size", "target", "copies")


def corrected(mixed: DataFrame, most: int) -> DataFrame:
    """``mixed`` with one copy more or less of one document per source where that brings the source closer to its target."""
    taken = mixed.groupBy(F.col("d_source").alias("m_source")).agg(
        (F.sum(F.col("copies") * F.col("size")) - F.first("target")).alias("miss")
    )
    open_rows = mixed.join(taken, F.expr("d_source <=> m_source"))
    changes = [
        F.when(allowed, F.struct(F.abs(F.col("miss") + step * F.col("size")).alias("left"), F.col("doc_id"), F.lit(step).alias("step")))
        for step, allowed in ((1, F.col("copies") < most), (-1, F.col("copies") > 0))
    ]
    best = (
        open_rows.groupBy("m_source").agg(F.min(F.least(*changes)).alias("best"), F.first("miss").alias("miss"))
        .where("best.left < abs(miss)")
        .select("m_source", F.col("best.doc_id").alias("changed"), F.col("best.step").alias("step"))
    )
    change = F.when(F.col("doc_id") == F.col("changed"), F.col("step")).otherwise(0)
    return mixed.join(best, F.expr("d_source <=> m_source"), "left").select(
        *(c for c in mixed.columns if c != "copies"), (F.col("copies") + change).alias("copies")
    )
