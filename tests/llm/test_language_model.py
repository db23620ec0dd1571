"""The suffix-tree language model against a plain tree of dictionaries, and on held-out texts."""

from __future__ import annotations

import inspect
import random
import re
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from helpers import data
from pyspark.sql import functions as F

from ledgerlens.llm.language_model import DISCOUNT, LEAST_COUNT, asked, fit_suffix_tree, score_texts
from ledgerlens.llm.packed_rows import pack, unpack


def tokens(text: str | None) -> tuple[str, ...]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return (*re.findall(r"[^\x20\x09-\x0D]+", lowered), "")


class PlainTree:
    def __init__(self, texts, depth, least_count, least_gain):
        self.words = Counter(w for text in texts for w in tokens(text))
        self.size, self.depth, self.states = sum(self.words.values()), depth, {}
        counts = Counter(t[i : i + k] for t in map(tokens, texts) for k in range(1, depth + 2) for i in range(len(t) - k + 1))
        for k in range(1, depth + 1):
            after = defaultdict(dict)
            for run, n in counts.items():
                if len(run) == k + 1 and n >= least_count:
                    after[run[:-1]][run[-1]] = n
            grown = {}
            for context, seen in after.items():
                n = counts[context]
                rest = 1 - sum(x - DISCOUNT for x in seen.values()) / n
                p = {w: (x - DISCOUNT) / n + rest * self.p(context[1:], w) for w, x in seen.items()}
                gain = sum(x * log10(p[w] / self.p(context[1:], w)) for w, x in seen.items()) + (n - sum(seen.values())) * log10(rest)
                if gain > least_gain:
                    grown[context] = p, rest
            self.states |= grown

    def p(self, context, word):
        if not context:
            return (self.words[word] + 0.5) / (self.size + 0.5 * (len(self.words) + 1))
        if context not in self.states:
            return self.p(context[1:], word)
        seen, rest = self.states[context]
        return seen[word] if word in seen else rest * self.p(context[1:], word)

    def score(self, text, depth):
        t = tokens(text)
        return sum(log10(self.p(t[max(i - depth, 0) : i], w)) for i, w in enumerate(t))


@pytest.mark.parametrize("shared_part", [1, 40, 1 << 19])
def test_scores_equal_a_plain_tree(documents, shared_part):
    rng = random.Random(2)
    chain = {a + b: rng.choice("abcde") for a in "abcde" for b in "abcde"}
    texts = [None, "", "A a \x0b a b", "É é", "never seen"]
    for _ in range(150):
        text = rng.choices("abcde", k=2)
        while rng.random() < 0.95:
            text.append(chain.get("".join(text[-2:]), "a") if rng.random() < 0.8 else rng.choice(["a", "b", f"w{rng.randrange(60)}"]))
        texts.append(" ".join(text))
    docs = documents(texts)
    tree = fit_suffix_tree(docs.where("doc_id <> 4"), least_count=3, least_gain=1.0)
    plain = PlainTree(texts[:4] + texts[5:], 2, 3, 1.0)
    assert {len(s) for s in plain.states} == {1, 2}
    rows = {r.doc_id: r for r in score_texts(docs, tree, shared_part=shared_part).collect()}
    for i, text in enumerate(texts):
        known = [w for w in tokens(text) if plain.words[w]]
        assert (rows[i].n_tokens, rows[i].n_known) == (len(tokens(text)), len(known))
        assert rows[i].base_score == pytest.approx(plain.score(text, 0))
        assert rows[i].score == pytest.approx(plain.score(text, 2))
    assert all(sum(plain.p(context, w) for w in [*plain.words, "never"]) == pytest.approx(1) for context in plain.states)


def test_the_least_count_is_the_same_for_every_corpus():
    assert inspect.signature(fit_suffix_tree).parameters["least_count"].default == LEAST_COUNT


def test_no_training_texts(documents):
    docs = documents(["one two", None])
    tree = fit_suffix_tree(docs.where("false"))
    assert tree.train_tokens == tree.vocabulary == 0
    assert [(r.n_tokens, r.n_known, r.score) for r in score_texts(docs, tree).orderBy("doc_id").collect()] == [(3, 0, 0.0), (1, 0, 0.0)]
    assert score_texts(docs.where("false"), tree).collect() == []


def test_contexts_predict_held_out_texts(spark):
    docs = spark.read.parquet(data("sf0.01/documents.parquet"))
    held_out = F.expr("doc_id % 5 = 1")
    scores = score_texts(docs.where(held_out), fit_suffix_tree(docs.where(~held_out)))
    total = scores.agg(F.sum("base_score").alias("base"), F.sum("score").alias("score"), F.sum("n_tokens").alias("n")).first()
    assert (total.score - total.base) / total.n > 0.01


def test_a_key_that_many_texts_need_moves_once():
    keys = np.random.default_rng(3).integers(0, 2**64, 20_000, np.uint64)
    needed, texts = np.tile(keys, 5), np.repeat(np.arange(5, dtype=np.int32), len(keys))
    rows = asked(pa.array([10, 11, 12, 13, 14]), needed, texts, 2)
    assert rows["part"].to_pylist() == [0, 1, 2, 3]
    parts = [unpack(x) for x in rows["packed"]]
    assert np.array_equal(np.concatenate([x["key"].to_numpy().view(np.uint64) for x in parts]), np.sort(keys))
    assert all(sorted(x) == [0, 1, 2, 3, 4] for part in parts for x in part["texts"].to_pylist())
    assert rows["doc_ids"].to_pylist() == [[10, 11, 12, 13, 14]] * 4
    # Moved one by one, each would take a key and an id of 8 bytes.
    assert rows.nbytes < 4 * len(needed)


def test_packed_sequences_take_half_of_their_bytes():
    rng = np.random.default_rng(4)
    words = rng.integers(0, 2**64, 2_000, np.uint64)
    pairs = {"context": np.sort(rng.choice(words, 50_000)), "shorter": rng.choice(words, 50_000), "n": np.ones(50_000, np.int64)}
    packed = pack(pairs, repeated=["context", "shorter"])
    assert len(packed) < 8 * 50_000
    rows = unpack(pa.scalar(packed))
    assert all(np.array_equal(rows[name].to_numpy().view(x.dtype), x) for name, x in pairs.items())
