"""Passages that occur in more than one document, by a sparse suffix array.

A full suffix array has an entry for every word of the corpus. This one keeps
only suffixes that start at minimisers: in every run of neighbouring short word
groups, the one with the smallest hash. The choice depends on the text alone,
so copies of a passage keep the same suffixes. Sorted by their first words,
equal suffixes become neighbours, across partitions of one global order, and
even a passage that a third of all documents share spreads over many of them.

From every suffix that equals a neighbour, the match is then extended to both
sides: each window of the least passage length that keeps this suffix is looked
up among the windows of all such suffixes. Windows found in another document
merge to passages. The result is exact: a word belongs to a passage if
and only if it lies in a run of that many words that another document has too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.text_hashes import Words, positions, word_batches

#: Least length of a passage.
PASSAGE_WORDS = 50
#: Words whose hash decides which suffixes are kept.
GROUP_WORDS = 5


def sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``best`` (minimum or maximum) of every ``width`` neighbouring values."""
    done = 1
    while done < width:
        shift = min(done, width - done)
        values = best(values[:-shift], values[shift:])
        done += shift
    return values


def minimisers(words: Words, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and word position of the word groups that are smallest in some run of ``step`` groups."""
    hashes, counts = words.windows(GROUP_WORDS)
    firsts = np.cumsum(counts) - counts
    runs = positions(firsts, np.maximum(counts - step + 1, 0))
    if not len(runs):
        return runs, runs
    # A group is smallest in one of its runs if the largest of the minima of its runs is its own hash.
    minima = np.zeros(len(hashes) + 2 * step - 2, np.uint64)
    minima[runs + step - 1] = sliding(np.minimum, hashes, step)[runs]
    places = np.flatnonzero(sliding(np.maximum, minima, step)[: len(hashes)] == hashes)
    texts = np.searchsorted(np.cumsum(counts), places, "right")
    return texts, places - firsts[texts]


def kept_suffixes(docs: DataFrame, passage: int) -> DataFrame:
    """``prefix, doc_id, position`` of every kept suffix; ``prefix`` hashes its first words."""
    step = 2 * passage // 3
    prefix = passage - step + 1

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, words in word_batches(batch):
                texts, places = minimisers(words, step)
                hashes, counts = words.windows(prefix)
                long_enough = places < counts[texts]
                texts, places = texts[long_enough], places[long_enough]
                own = hashes[(np.cumsum(counts) - counts)[texts] + places].view(np.int64)
                ids = batch.column("doc_id").take(pa.array(texts + at))
                yield pa.record_batch({"prefix": pa.array(own), "doc_id": ids, "position": pa.array(places.astype(np.int32))})

    rows = docs.select("doc_id", "text")
    schema = rows.select(F.lit(0).cast("long").alias("prefix"), "doc_id", F.lit(0).alias("position")).schema
    return rows.mapInArrow(suffixes, schema)


def equal_neighbours(suffixes: DataFrame) -> DataFrame:
    """``doc_id, position`` of suffixes that start like the one before or after them in sorted order.

    The first and last of each partition come along unseen, as their neighbour
    may be in the next one.
    """

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last row so far, whose next neighbour is still to come
        held_equal = True
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = batch if held is None else pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            prefixes = rows.column("prefix").to_numpy()
            same = prefixes[1:] == prefixes[:-1]
            equal = np.concatenate([[held_equal], same]) | np.concatenate([same, [False]])
            held, held_equal = rows.slice(len(rows) - 1), bool(equal[-1])
            yield rows.slice(0, len(rows) - 1).filter(pa.array(equal[:-1])).select(["doc_id", "position"])
        if held is not None:
            yield held.select(["doc_id", "position"])

    ordered = suffixes.repartitionByRange("prefix", "doc_id", "position").sortWithinPartitions("prefix", "doc_id", "position")
    return ordered.mapInArrow(matched, suffixes.select("doc_id", "position").schema)


def repeated_passages(docs: DataFrame, passage: int = PASSAGE_WORDS) -> DataFrame:
    """``doc_id, start, end, first_doc_id``: passages that other documents have too.

    ``start`` and ``end`` count words from 0, ``end`` excluded; words lie
    between ASCII white space. ``first_doc_id`` is the smallest document with
    any part of the passage, so dropping passages where it is another document
    leaves one copy. Repeats within one document do not count. Null texts and
    texts of fewer than ``passage`` words have none. ``doc_id`` must be unique.
    """
    step = 2 * passage // 3
    equal = equal_neighbours(kept_suffixes(docs, passage))
    per_text = equal.groupBy("doc_id").agg(F.collect_list("position").alias("positions"))

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, words in word_batches(batch):
                hashes, counts = words.windows(passage)
                groups, n_groups = words.windows(GROUP_WORDS)
                begins = np.cumsum(n_groups) - n_groups
                found = batch.column("positions").slice(at, len(counts))
                equal = np.repeat(begins, found.value_lengths().to_numpy()) + found.flatten().to_numpy()
                # Copies of a window keep the smallest group of its first run, so the suffix there must have an equal.
                known = np.full(len(groups), np.iinfo(np.uint64).max)
                known[equal] = groups[equal]
                near = sliding(np.minimum, known, step) == sliding(np.minimum, groups, step)
                starts = positions(begins, counts)
                chosen = np.flatnonzero(near[starts])
                texts = np.searchsorted(np.cumsum(counts), chosen, "right")
                ids = batch.column("doc_id").take(pa.array(texts + at))
                found = {"window": hashes[chosen].view(np.int64), "start": (starts[chosen] - begins[texts]).astype(np.int32)}
                yield pa.record_batch({"doc_id": ids, **{k: pa.array(v) for k, v in found.items()}})

    texts = docs.select("doc_id", "text").join(per_text, "doc_id")
    schema = texts.select("doc_id", F.lit(0).cast("long").alias("window"), F.lit(0).alias("start")).schema
    windows = texts.mapInArrow(around, schema)
    repeated = (
        windows.groupBy("window").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last"))
        .where("first_doc_id < last")
        .select("window", "first_doc_id")
    )
    in_text = Window.partitionBy("doc_id").orderBy("start")
    apart = F.coalesce(F.col("start") - F.lag("start").over(in_text) > passage, F.lit(True))
    return (
        windows.join(repeated, "window")
        .withColumn("apart", apart.cast("int"))
        .withColumn("span", F.sum("apart").over(in_text))
        .groupBy("doc_id", "span")
        .agg(F.min("start").alias("start"), (F.max("start") + passage).alias("end"), F.min("first_doc_id").alias("first_doc_id"))
        .drop("span")
    )
