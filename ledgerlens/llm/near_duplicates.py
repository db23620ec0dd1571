"""Near-duplicate documents: an exact Jaccard join on word shingles by parity sketches.

The shingles of a text are dealt to a number of segments by hash, and the
hashes in each segment are XORed. A shingle that only one of two texts has
changes one segment, so the number of unequal segments is at most the size of
the symmetric difference of the two sets. Jaccard similarity bounds that
difference by the set sizes. With more segments than that bound, two linked
texts must agree on a whole segment (pigeonhole), and an equi-join on segments
finds every linked pair. Segment counts are fixed per band of sizes.

Some agreements say little: empty segments, and segments that hold only a
passage many documents share. Each sketch has spare segments beyond the bound,
and every text leaves out as many of its commonest ones. As all texts rank
segments alike, the rarest segment that a linked pair shares is never left out.

Texts that share a segment meet in the group of the smallest of them. A text
has few such groups, since the same text tends to be smallest in most of its
segments. Groups compare whole shingle sets exactly and report only links that
join texts not joined before, never all pairs. Large groups are cut into
blocks, and each pair of blocks is a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored
from ledgerlens.llm.text_hashes import Words, positions, scramble, word_batches
from ledgerlens.operators.components import connected_components

SHINGLE_WORDS = 5
#: Two texts are linked when they share at least this percentage of their joint shingles.
MIN_PERCENT = 80
#: Spare segments, as a share of the segments that pigeonhole needs.
SPARE_SHARE = 0.2
#: Texts compared with each other in one task; larger groups become pairs of blocks.
BLOCK_TEXTS = 2048


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text in ascending order, and where each text's begin.

    A text with fewer words than a shingle has one, its whole sequence.
    """
    hashes, counts = words.windows(size)
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    firsts = np.concatenate([[0], np.cumsum(counts)])
    own = {}
    for length in range(1, size):
        whole, n = words.windows(length)
        at = np.concatenate([[0], np.cumsum(n)])
        for row in short[words.counts[short] == length]:
            own[row] = whole[at[row] : at[row] + 1] ^ np.uint64(length)
    sets = [own[i] if i in own else np.unique(hashes[a:b]) for i, (a, b) in enumerate(zip(firsts, firsts[1:]))]
    return np.concatenate(sets) if sets else hashes, np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)])


def set_ids(shingles: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """One number per set, equal for equal sets; 0 for an empty one."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(scramble(shingles), dtype=np.uint64)])
    ids = scramble(sums[firsts[1:]] - sums[firsts[:-1]] + np.diff(firsts).astype(np.uint64))
    return np.where(np.diff(firsts) == 0, np.uint64(0), ids).view(np.int64)


def size_bands(largest: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """First set size of each band, and the largest symmetric difference of a linked pair whose larger set is in it."""
    starts = [1]
    while starts[-1] <= largest * 100 // percent:
        starts.append(int(starts[-1] * 1.6) + 1)
    lasts = np.array(starts[1:]) - 1
    return np.array(starts), 2 * lasts * (100 - percent) // (100 + percent)


def segment_keys(
    shingles: np.ndarray, firsts: np.ndarray, percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Segment hashes of all sets as (set index, hash, segments that may still be left out).

    A set takes part in its own band and in the next if a larger partner could
    be there. Bands where linked sets must be equal have no segments.
    """
    sizes = np.diff(firsts)
    if not len(shingles):
        return
    starts, differences = size_bands(int(sizes.max()), percent)
    low = np.searchsorted(starts, sizes, "right") - 1
    high = np.searchsorted(starts, sizes * 100 // percent, "right") - 1
    for band, difference in enumerate(differences):
        sets = np.flatnonzero((sizes > 0) & (low <= band) & (band <= high))
        if not difference or not len(sets):
            continue
        spare = int(SPARE_SHARE * (difference + 1)) + 1
        n = int(difference) + 1 + spare
        own = shingles[positions(firsts[sets], sizes[sets])]
        cells = np.repeat(np.arange(len(sets)) * n, sizes[sets]) + (own % np.uint64(n)).astype(np.int64)
        order = np.argsort(cells, kind="stable")
        at = np.flatnonzero(np.diff(cells[order], prepend=-1))
        parities = np.bitwise_xor.reduceat(scramble(own[order]), at)
        filled = cells[order][at]
        empty = n - np.bincount(filled // n, minlength=len(sets))
        # A set with more empty segments than spare ones keeps the last of them as keys.
        for i in np.flatnonzero(empty > spare):
            gaps = np.setdiff1d(np.arange(n), filled[filled // n == i] - i * n)[spare:]
            filled, parities = np.append(filled, gaps + i * n), np.append(parities, np.zeros(len(gaps), np.uint64))
        keys = scramble(parities + scramble((filled % n + (band << 32)).astype(np.uint64)))
        yield sets[filled // n], keys.view(np.int64), np.maximum(spare - empty, 0)[filled // n]


def document_sets(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, n_shingles, set_id`` of each document."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, words in word_batches(batch, lower=True):
                shingles, firsts = shingle_sets(words, size)
                ids = batch.column("doc_id").slice(at, len(firsts) - 1)
                columns = {"doc_id": ids, "n_shingles": np.diff(firsts), "set_id": set_ids(shingles, firsts)}
                yield pa.record_batch({k: pa.array(v) if isinstance(v, np.ndarray) else v for k, v in columns.items()})

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(summed, rows.select("doc_id").schema.add("n_shingles", "long").add("set_id", "long"))


def shared_segments(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``set_id, leader``: the groups that each set must meet others in."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies within a task need no second set of keys
        for batch in batches:
            for _, words in word_batches(batch, lower=True):
                shingles, firsts = shingle_sets(words, size)
                ids = set_ids(shingles, firsts)
                fresh = np.zeros(len(ids), bool)
                fresh[np.unique(ids, return_index=True)[1]] = True
                fresh &= np.array([i not in seen for i in ids.tolist()], bool)
                seen.update(ids.tolist())
                for sets, keys, spare in segment_keys(shingles, firsts, percent):
                    new = fresh[sets]
                    columns = {"key": keys[new], "set_id": ids[sets[new]], "spare": spare[new].astype(np.int32)}
                    yield pa.record_batch({k: pa.array(v) for k, v in columns.items()})

    keys = docs.select("text").mapInArrow(keyed, "key long, set_id long, spare int")
    together = Window.partitionBy("key")
    shared = (
        keys.withColumn("leader", F.min("set_id").over(together))
        .withColumn("last", F.max("set_id").over(together))
        .withColumn("n", F.count("*").over(together))
        .where("leader < last")
    )
    commonest_first = Window.partitionBy("set_id", "spare").orderBy(F.desc("n"), "key")
    return (
        shared.groupBy("set_id", "spare", "key", "n").agg(F.min("leader").alias("leader"))
        .withColumn("place", F.row_number().over(commonest_first))
        .where("place > spare")
        .select("set_id", "leader")
        .distinct()
    )


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two ascending shingle sets are linked."""
    joint = np.concatenate([a, b])
    joint.sort()
    shared = int(np.count_nonzero(joint[1:] == joint[:-1]))
    return 100 * shared >= percent * (len(joint) - shared)


def joining_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between sets that connect everything that links connect, without cycles.

    Parity bits of the sets rule out most pairs; the rest are compared exactly,
    most alike first, unless they are already connected.
    """
    n = len(ids)
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    ids, sets, sizes = ids[order], [sets[i] for i in order], sizes[order]
    bits = 64 * max(4, min(64, int(sizes.max()) // 64))
    sketches = np.zeros((n, bits // 8), np.uint8)
    for i, s in enumerate(sets):
        odd = np.bincount((s >> np.uint64(20)) % np.uint64(bits), minlength=bits) & 1
        sketches[i] = np.packbits(odd.astype(np.uint8))
    sketches = sketches.view(np.uint64)
    group, links = np.arange(n), []
    for i in range(1, n):
        first = np.searchsorted(sizes, -(-int(sizes[i]) * percent // 100))
        others = np.flatnonzero(group[first:i] != group[i]) + first
        apart = np.bitwise_count(sketches[others] ^ sketches[i]).sum(1, dtype=np.int64)
        near = apart * (100 + percent) <= (sizes[others] + sizes[i]) * (100 - percent)
        for j in others[near][np.argsort(apart[near], kind="stable")]:
            if group[j] != group[i] and similar(sets[i], sets[j], percent):
                links.append((int(ids[i]), int(ids[j])))
                group[group == group[i]] = group[j]
    return links


def near_duplicate_groups(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case. ``component_id`` is the smallest ``doc_id`` that links lead to.
    A null or wordless text has no shingles and is linked with nothing; other
    columns of ``docs`` are not read. ``doc_id`` must be unique.
    """
    documents = stored(document_sets(docs, size), "near-duplicates-documents")
    meetings = stored(shared_segments(docs, size, percent), "near-duplicates-meetings")
    crowds = meetings.groupBy("leader").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK_TEXTS).cast("int")
    block = F.expr("pmod(xxhash64(set_id), blocks)").cast("int")
    tasks = (
        meetings.join(crowds, "leader")
        .withColumn("blocks", blocks)
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("set_id", "leader", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    samples = documents.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    wanted = tasks.groupBy("set_id").agg(F.collect_list(F.struct("leader", "low", "high")).alias("tasks")).join(samples, "set_id")

    def as_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, words in word_batches(batch, lower=True):
                shingles, firsts = shingle_sets(words, size)
                rows = batch.slice(at, len(firsts) - 1)
                binary = [shingles[a:b].tobytes() for a, b in zip(firsts, firsts[1:])]
                yield pa.record_batch({"set_id": rows.column("set_id"), "tasks": rows.column("tasks"), "shingles": pa.array(binary, pa.binary())})

    def linked(group: pd.DataFrame) -> pd.DataFrame:
        ids = group["set_id"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
        return pd.DataFrame(joining_links(ids, sets, percent), columns=["src", "dst"], dtype=np.int64)

    texts = docs.select("doc_id", "text").join(wanted, "doc_id").select("set_id", "tasks", "text")
    sets = texts.mapInArrow(as_sets, texts.select("set_id", "tasks").schema.add("shingles", "binary"))
    links = sets.select("set_id", "shingles", F.inline("tasks")).groupBy("leader", "low", "high").applyInPandas(linked, "src long, dst long")
    links = stored(links, "near-duplicates-links")
    ends = links.select(F.col("src").alias("node")).union(links.select("dst"))
    groups = connected_components(ends, links).select(F.col("node").alias("set_id"), "component")
    classed = documents.join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = classed.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return classed.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id")
    )
