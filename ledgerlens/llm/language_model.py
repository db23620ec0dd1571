"""Log-probabilities of texts under a probabilistic suffix tree learned from the corpus.

A state of the tree is a context, the last few words of what was read so far.
The root knows how often each word occurs. A longer context becomes a state
only if the words after it diverge from what the next shorter context predicts,
by so much that the training text gains more than a set log-likelihood. Each
state discounts the words it has seen and gives the rest of its probability to
the shorter context's prediction. A word is scored in the longest state that
fits its history.

The tree is a table that grows with the corpus, and no task ever holds it. The
score of a text is a sum over entries of that table: one for each word, plus
corrections for each state that its words pass. Entries that a set share of all
words uses go to every task, and there cannot be many of them; what these do not
settle is joined. A bit map of fixed size tells beforehand which keys can be in
the table at all; with more entries it lets more misses pass, but never loses an
entry.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.packed_rows import pack, unpack
from ledgerlens.llm.storage import stored
from ledgerlens.llm.text_hashes import Words, positions, scramble, word_batches

#: Most words of a context.
DEPTH = 2
#: Word sequences seen less often are no part of a state, however large the corpus is.
LEAST_COUNT = 8
#: Taken off each count in a state, for words not seen there.
DISCOUNT = 0.5
#: Log10-likelihood of the training text that a state must gain.
LEAST_GAIN = 3.0
#: Every task holds the entries that one in so many words uses, which are at most so many for words,
#: and for each length of sequences and contexts.
SHARED_PART = 1 << 19
#: The bit map has 64 times as many bits.
MAP_WORDS = 1 << 20
#: Sequences that a task gathers before it counts them or looks them up.
GATHERED = 1 << 21
#: Hash of the end of a text, which counts as a word.
END = np.uint64(0x2545F4914F6CDD1D)


@dataclass
class SuffixTree:
    """``entries`` has ``key, value, is_word, n``: what each occurrence of a key adds to a text's log10-probability."""

    entries: DataFrame
    train_tokens: int
    vocabulary: int
    depth: int

    @property
    def unseen(self) -> float:
        """Log10-probability of a word that the training texts lack."""
        return float(np.log10(0.5 / (self.train_tokens + 0.5 * (self.vocabulary + 1))))


def with_ends(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts with an end after each, and the number of tokens of each text."""
    return np.insert(words.hashes, words.first[1:], END), words.counts + 1


def sequences(tokens: np.ndarray, counts: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For lengths from 1 to ``longest``, the keys of all sequences of so many tokens, and where each begins.

    A key is made of the keys of the sequence without its last token and
    without its first one. Sequences do not cross from one text to the next.
    """
    keys, firsts = tokens, np.cumsum(counts) - counts
    yield keys, np.arange(len(tokens))
    for size in range(2, longest + 1):
        keys = joined_keys(keys[:-1], keys[1:])
        yield keys, positions(firsts, np.maximum(counts - size + 1, 0))


def joined_keys(context: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    return scramble(context * np.uint64(0x9E3779B97F4A7C15) + (shorter ^ (shorter >> np.uint64(29))))


def bit_map(keys: DataFrame) -> np.ndarray:
    """A bit map of the column ``key``: at most ``MAP_WORDS`` numbers reach the driver, however many keys there are."""
    bit = lambda shift: F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned("key", shift).bitwiseAND(63).cast("int"))
    bits = F.bit_or(bit(58).bitwiseOR(bit(52)))
    rows = keys.groupBy(F.col("key").bitwiseAND(MAP_WORDS - 1).alias("at")).agg(bits.alias("bits")).toArrow()
    found = np.zeros(MAP_WORDS, np.int64)
    found[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return found.view(np.uint64)


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be among those of the bit map; never false for one that is."""
    own = bits[(keys & np.uint64(MAP_WORDS - 1)).astype(np.int64)]
    return (own >> (keys >> np.uint64(58))) & (own >> (keys >> np.uint64(52) & np.uint64(63))) & np.uint64(1) == 1


def count_words(docs: DataFrame) -> DataFrame:
    """``key, n``: how often each word occurs."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in gathered(with_ends(words)[0][None] for batch in batches for _, words in word_batches(batch, lower=True)):
            keys, n = np.unique(held[0], return_counts=True)
            yield pa.record_batch({"key": pa.array(keys.view(np.int64)), "n": pa.array(n)})

    return docs.mapInArrow(partial, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def gathered(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """The columns of all ``arrays``, joined to arrays of little more than ``GATHERED`` columns."""
    held, n_held = [], 0
    for array in arrays:
        held.append(array)
        n_held += array.shape[1]
        if n_held > GATHERED:
            yield np.concatenate(held, axis=1)
            held, n_held = [], 0
    if n_held:
        yield np.concatenate(held, axis=1)


def count_sequences(docs: DataFrame, size: int, frequent: Broadcast, least_count: int, n_tokens: int) -> DataFrame:
    """``key, context, shorter, n``: how often each sequence of ``size`` words occurs, if at least ``least_count`` times.

    ``context`` is the key without its last word and ``shorter`` without its
    first. Only sequences of which both may be ``frequent`` count. Most
    sequences are rare, so they move packed, in parts of a few million.
    """
    bits = max(n_tokens.bit_length() - 22, 2)
    # Parts by both keys: the sequences of a frequent context are spread, and yet each part has few different keys.
    columns = bits - bits // 2
    by_context, by_shorter = np.uint64(64 - bits // 2), np.uint64(64 - columns)

    def pairs_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, words in word_batches(batch, lower=True):
            *_, (parts, begins) = sequences(*with_ends(words), size - 1)
            # The parts of a sequence are neighbours, unless the text ends between them.
            begins = begins[:-1][np.diff(begins) == 1]
            known = may_hold(frequent.value, parts)
            begins = begins[known[begins] & known[begins + 1]]
            yield np.stack([parts[begins], parts[begins + 1]])

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in gathered(pairs for batch in batches for pairs in pairs_of(batch)):
            context, shorter = held
            # Part, context and shorter, each by its first bits; a few equal sequences may stay apart.
            part = (context >> by_context) << np.uint64(columns) | shorter >> by_shorter
            within = context << np.uint64(bits - columns) >> np.uint64(32 + bits) << np.uint64(32) | shorter << np.uint64(columns) >> np.uint64(32)
            order = np.argsort(part << np.uint64(64 - bits) | within)
            context, shorter, part = context[order], shorter[order], part[order]
            first = np.flatnonzero(np.concatenate([[True], (context[1:] != context[:-1]) | (shorter[1:] != shorter[:-1])]))
            context, shorter, part, n = context[first], shorter[first], part[first], np.diff(first, append=len(order))
            own, starts = np.unique(part, return_index=True)
            rows = [
                pack({"context": context[a:b], "shorter": shorter[a:b], "n": n[a:b]}, repeated=["context", "shorter"])
                for a, b in pairwise([*starts, len(part)])
            ]
            yield pa.record_batch({"part": pa.array(own.view(np.int64)), "rows": pa.array(rows, pa.binary())})

    def total(packed: pa.Table) -> pa.Table:
        rows = pa.concat_tables(unpack(x) for x in packed["rows"])
        found = counted(*(rows[name].to_numpy().view(np.uint64) for name in ("context", "shorter")), rows["n"].to_numpy())
        often = found[-1] >= least_count
        return pa.table({name: x[often].view(np.int64) for name, x in zip(("key", "context", "shorter", "n"), found, strict=True)})

    rows = docs.mapInArrow(partial, "part long, rows binary")
    return rows.groupBy("part").applyInArrow(total, "key long, context long, shorter long, n long")


def counted(context: np.ndarray, shorter: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each different sequence once: its key, its two parts and the sum of ``n``."""
    keys = joined_keys(context, shorter)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else order
    return keys[first], context[order[first]], shorter[order[first]], np.add.reduceat(n[order], first) if len(keys) else n


def state_key(context: str | Column) -> Column:
    """The key of a context's own entry, which applies to every word after it."""
    return F.bitwise_not(context)


def longer_states(shorter: DataFrame, counts: DataFrame, least_gain: float) -> tuple[DataFrame, DataFrame]:
    """States with one more word of context: their sequences like ``shorter``, and their entries.

    ``shorter`` has ``key, n, p``: sequences, their counts and the probability
    of the last word after the others. ``counts`` are those of longer ones.
    """
    own = shorter.select(F.col("key").alias("context"), F.col("n").alias("context_n"))
    before = shorter.select(F.col("key").alias("shorter"), F.col("p").alias("p_shorter"))
    seen = counts.join(own, "context").join(before, "shorter")
    seen = stored(seen, "language-model-sequences")
    rest = seen.groupBy("context").agg((1 - F.sum(F.col("n") - DISCOUNT) / F.max("context_n")).alias("rest"))
    p = (F.col("n") - DISCOUNT) / F.col("context_n") + F.col("rest") * F.col("p_shorter")
    predicted = seen.join(rest, "context").withColumn("p_own", p)
    gain = F.sum(F.col("n") * F.log10(F.col("p_own") / F.col("p_shorter"))) + (F.max("context_n") - F.sum("n")) * F.log10(F.max("rest"))
    states = predicted.groupBy("context").agg(gain.alias("gain"), F.max("context_n").alias("n"), F.max("rest").alias("rest"))
    states = stored(states.where(F.col("gain") > least_gain), "language-model-states")
    joined = predicted.join(states.select("context", F.lit(True).alias("kept")), "context", "left")
    sequences_ = joined.select("key", "n", F.when(F.col("kept"), F.col("p_own")).otherwise(F.col("p_shorter")).alias("p"))
    entries = states.select(state_key("context").alias("key"), F.log10("rest").alias("value"), F.lit(False).alias("is_word"), "n").unionByName(
        joined.where("kept").select("key", (F.log10(F.col("p_own") / F.col("p_shorter")) - F.log10("rest")).alias("value"), F.lit(False).alias("is_word"), "n")
    )
    return stored(sequences_, "language-model-sequences"), entries


def fit_suffix_tree(
    docs: DataFrame, text: str = "text", depth: int = DEPTH, least_count: int = LEAST_COUNT, least_gain: float = LEAST_GAIN
) -> SuffixTree:
    """A suffix tree of all texts of ``docs``. Words lie between ASCII white space, A-Z count as a-z, null texts as empty."""
    docs = docs.select(F.col(text).alias("text"))
    words = stored(count_words(docs), "language-model-words")
    totals = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    tree = SuffixTree(words, totals.n, totals.v, depth)
    known = words.select("key", F.log10((F.col("n") + 0.5) / 0.5).alias("value"), F.lit(True).alias("is_word"), "n")
    shorter = words.where(F.col("n") >= least_count).withColumn("p", (F.col("n") + 0.5) / F.lit(tree.train_tokens + 0.5 * (tree.vocabulary + 1)))
    for size in range(2, depth + 2):
        frequent = docs.sparkSession.sparkContext.broadcast(bit_map(shorter))
        counts = count_sequences(docs, size, frequent, least_count, tree.train_tokens)
        shorter, entries = longer_states(shorter, counts, least_gain)
        known = known.unionByName(entries)
    tree.entries = stored(known, "language-model")
    return tree


@dataclass
class SharedEntries:
    """The most used entries, sorted by key, and a bit map of all entries."""

    keys: np.ndarray
    values: np.ndarray
    held: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of the keys found here, their values, and places of those that may be in the table only."""
        may = np.flatnonzero(may_hold(self.held, keys))
        if not len(self.keys):
            return may[:0], self.values, may
        at = np.minimum(np.searchsorted(self.keys, keys[may]), len(self.keys) - 1)
        hit = self.keys[at] == keys[may]
        return may[hit], self.values[at[hit]], may[~hit]


def shared_entries(tree: SuffixTree, part: int) -> tuple[SharedEntries, DataFrame]:
    """The entries that at least one in ``part`` training words uses, and the table of the others."""
    entries, often = tree.entries, F.col("n") * part >= tree.train_tokens
    rows = entries.where(often).select("key", "value").toArrow()
    keys, values = rows["key"].to_numpy().view(np.uint64), rows["value"].to_numpy()
    order = np.argsort(keys)
    return SharedEntries(keys[order], values[order], bit_map(entries)), entries.where(~often)


def score_texts(docs: DataFrame, tree: SuffixTree, text: str = "text", shared_part: int = SHARED_PART) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` of every document.

    ``score`` is the log10-probability of the words of the whole text and its
    end, ``base_score`` the same by the root alone, and ``n_known`` counts the
    words that the tree has seen. A null text counts as empty, which has an end
    too. ``doc_id`` must be unique.
    """
    often, others = shared_entries(tree, shared_part)
    table, depth = docs.sparkSession.sparkContext.broadcast(often), tree.depth
    # A text gets an answer from each part of the table, so their number grows more slowly than the corpus.
    bits = max((tree.train_tokens.bit_length() - 15) // 3, 1)

    def lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, open_keys, open_texts, n_texts, n_open = [], [], [], 0, 0
        for batch in batches:
            for at, words in word_batches(batch, lower=True):
                tokens, counts = with_ends(words)
                n = len(counts)
                text_of = np.repeat(np.arange(n), counts)
                found = {"n_tokens": counts, "n_known": np.zeros(n, np.int64), "base": np.zeros(n), "more": np.zeros(n)}
                shorter = None
                for size, (keys, begins) in enumerate(sequences(tokens, counts, depth + 1), 1):
                    # A longer sequence passes the state of its context and may have an entry of its own.
                    for wanted in (keys[begins],) if size == 1 else (keys[begins], ~shorter[begins]):
                        hits, values, unsettled = table.value.find(wanted)
                        found["base" if size == 1 else "more"] += np.bincount(text_of[begins[hits]], values, n)
                        if size == 1:
                            found["n_known"] = np.bincount(text_of[hits], minlength=n)
                        open_keys.append(wanted[unsettled])
                        open_texts.append((text_of[begins[unsettled]] + n_texts).astype(np.int32))
                        n_open += len(unsettled)
                    shorter = keys
                ids.append(batch.column("doc_id").slice(at, n))
                n_texts += n
                # What is settled needs no part of the table; the number only spreads it.
                yield message([at % (1 << bits)], [ids[-1]], [pack(found)])
                if n_open > GATHERED:
                    yield asked(pa.concat_arrays(ids), np.concatenate(open_keys), np.concatenate(open_texts), bits)
                    ids, open_keys, open_texts, n_texts, n_open = [], [], [], 0, 0
        if n_open:
            yield asked(pa.concat_arrays(ids), np.concatenate(open_keys), np.concatenate(open_texts), bits)

    def answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The entries of a part come before what asks for them.
        entries, known = [], Entries.of([])
        for batch in batches:
            at = 0
            for row in np.flatnonzero(batch.column("packed").is_valid().to_numpy(zero_copy_only=False)):
                if row > at:
                    entries.append(batch.slice(at, row - at))
                if entries:
                    entries, known = [], Entries.of(entries)
                at = row + 1
                ids, rows = batch.column("doc_ids")[row].values, unpack(batch.column("packed")[row])
                settled = "key" not in rows.column_names
                sums = {name: rows[name].combine_chunks() for name in rows.column_names} if settled else known.sums(rows, len(ids))
                yield pa.record_batch({"doc_id": ids, **sums})
            if at < len(batch):
                entries.append(batch.slice(at))

    rows = docs.select("doc_id", F.col(text).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    known = others.select(F.shiftrightunsigned("key", 64 - bits).alias("part"), "key", "value", "is_word")
    both = known.unionByName(rows.mapInArrow(lookups, f"part long, doc_ids array<{id_type}>, packed binary"), allowMissingColumns=True)
    both = both.repartition("part").sortWithinPartitions(F.col("part") * 2 + F.col("packed").isNotNull().cast("long"))
    found = both.mapInArrow(answers, f"doc_id {id_type}, n_tokens long, n_known long, base double, more double")
    base = F.sum("base") + F.sum("n_tokens") * tree.unseen
    return found.groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"), base.alias("base_score"), (base + F.sum("more")).alias("score")
    )


def message(parts: list[int], ids: list[pa.Array], packed: list[bytes]) -> pa.RecordBatch:
    """Rows for parts of the table: the texts that each is about, and its packed numbers."""
    offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    doc_ids = pa.ListArray.from_arrays(pa.array(offsets), pa.concat_arrays(ids))
    return pa.record_batch({"part": pa.array(parts, pa.int64()), "doc_ids": doc_ids, "packed": pa.array(packed, pa.binary())})


def asked(ids: pa.Array, keys: np.ndarray, texts: np.ndarray, bits: int) -> pa.RecordBatch:
    """For each part of the table its ``keys``, each once, with the places in ``ids`` of all texts that need it."""
    order = np.argsort(keys)
    keys, texts = keys[order], texts[order]
    bounds = np.searchsorted(keys >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
    parts, own_ids, packed = [], [], []
    for part in np.flatnonzero(np.diff(bounds)):
        own, needed = keys[bounds[part] : bounds[part + 1]], texts[bounds[part] : bounds[part + 1]]
        first = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
        present = np.zeros(len(ids), bool)
        present[needed] = True
        places = (np.cumsum(present, dtype=np.int32) - 1)[needed]
        by_key = pa.ListArray.from_arrays(pa.array(np.append(first, len(own)).astype(np.int32)), pa.array(places))
        parts.append(int(part))
        own_ids.append(ids.take(pa.array(np.flatnonzero(present))))
        packed.append(pack({"key": own[first], "texts": by_key}))
    return message(parts, own_ids, packed)


@dataclass
class Entries:
    """One part of the table, sorted by key."""

    keys: np.ndarray
    values: np.ndarray
    is_word: np.ndarray

    @classmethod
    def of(cls, batches: list[pa.RecordBatch]) -> Entries:
        """The entries in the rows ``key, value, is_word`` of all ``batches``."""
        column = lambda name, kind: np.concatenate([np.empty(0, kind), *(b.column(name).to_numpy(zero_copy_only=False).astype(kind) for b in batches)])
        keys = column("key", np.int64).view(np.uint64)
        order = np.argsort(keys)
        return cls(keys[order], column("value", np.float64)[order], column("is_word", bool)[order])

    def sums(self, rows: pa.Table, n: int) -> dict[str, np.ndarray]:
        """What the entries of the keys in ``rows`` add to each of ``n`` texts."""
        keys, texts = rows["key"].to_numpy().view(np.uint64), rows["texts"].combine_chunks()
        at = np.searchsorted(self.keys, keys)
        hit = at < len(self.keys)
        hit[hit] = self.keys[at[hit]] == keys[hit]
        values, is_word = np.zeros(len(keys)), np.zeros(len(keys), bool)
        values[hit], is_word[hit] = self.values[at[hit]], self.is_word[at[hit]]
        times, places = np.diff(texts.offsets.to_numpy()), texts.flatten().to_numpy()
        add = lambda x: np.bincount(places, np.repeat(x, times), n)
        base, every = add(np.where(is_word, values, 0)), add(np.where(is_word, 0, values))
        return {"n_tokens": np.zeros(n, np.int64), "n_known": add(is_word).astype(np.int64), "base": base, "more": every}
