"""Quality rules as a short-circuit cascade.

A document is kept when no rule rejects it. The first rejection settles that,
so the order of the rules decides the cost but never the outcome. Each rule is
timed and counted on a sample; rules that reject most per second go first.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from operator import eq

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 5
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
LETTERS = CAPITALS + bytes(range(97, 123))


class TextMeasures:
    """Measures of one text, each computed when first asked for. Words lie between ASCII white space."""

    def __init__(self, text: str | None):
        self.data = (text or "").encode("utf-8", "replace")

    @cached_property
    def words(self) -> list[bytes]:
        return self.data.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(b"".join(self.words).decode())

    @cached_property
    def n_symbols(self) -> int:
        return len(self.data) - len(self.data.translate(None, SYMBOLS))

    @cached_property
    def n_capitals(self) -> int:
        return len(self.data) - len(self.data.translate(None, CAPITALS))

    @cached_property
    def n_letters(self) -> int:
        return len(self.data) - len(self.data.translate(None, LETTERS))

    @cached_property
    def lines(self) -> list[bytes]:
        """The lines that hold a word."""
        return [line for line in self.data.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines equal to an earlier one."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words that lie in a run of five words which the text holds at least twice."""
        runs = list(zip(*(self.words[i:] for i in range(WINDOW_WORDS))))
        if len(set(runs)) == len(runs):
            return 0
        counts, covered, to = Counter(runs), 0, 0
        for i, run in enumerate(runs):
            if counts[run] > 1:
                covered += i + WINDOW_WORDS - max(to, i)
                to = i + WINDOW_WORDS
        return covered


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[TextMeasures], bool]


BASE_RULES = (
    Rule("few_words", lambda t: t.n_words < 10),
    Rule("repeated_runs", lambda t: 100 * t.n_repeat_words > 20 * t.n_words),
)
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda t: 10 * t.n_symbols > t.n_words),
    Rule("capitals", lambda t: 2 * t.n_capitals > t.n_letters > 0),
    Rule("word_length", lambda t: not 2 * t.n_words <= t.word_chars <= 20 * t.n_words),
    Rule("repeated_lines", lambda t: 2 * t.n_dup_lines > len(t.lines)),
    Rule("stutter", lambda t: 5 * sum(map(eq, t.words, t.words[1:])) > t.n_words),
)


def ordered_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, fraction: float = 0.01, seed: int = 1) -> list[Rule]:
    """``rules`` by rejected documents per second on a sample of ``docs``, best first."""

    def tried(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for i, rule in enumerate(rules):
                began = time.perf_counter()
                rejected = sum(rule.rejects(TextMeasures(text)) for text in batch["text"])
                rows.append((i, rejected, time.perf_counter() - began))
            yield pd.DataFrame(rows, columns=["rule", "rejected", "seconds"])

    trials = docs.select("text").sample(fraction, seed).mapInPandas(tried, "rule int, rejected long, seconds double")
    gains = {
        r["rule"]: r["gain"]
        for r in trials.groupBy("rule").agg((F.sum("rejected") / (F.sum("seconds") + 1e-9)).alias("gain")).collect()
    }
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: -gains.get(i, 0))]


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, measures: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, the asked ``measures`` of each whole text, ``base_failed`` and ``kept``.

    ``base_failed`` says whether one of the base rules rejects the text; such a
    text is never kept. The measures are counts, 0 for a null or empty text,
    which is rejected for having few words. Other columns are not read.
    """
    cascade = ordered_rules(docs, tuple(r for r in rules if r not in BASE_RULES))

    def judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                t = TextMeasures(text)
                base_failed = any(rule.rejects(t) for rule in BASE_RULES)
                kept = not base_failed and not any(rule.rejects(t) for rule in cascade)
                rows.append((*(getattr(t, m) for m in measures), base_failed, kept))
            found = pd.DataFrame(rows, columns=[*measures, "base_failed", "kept"])
            found.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield found

    rows = docs.select("doc_id", "text")
    schema = rows.select("doc_id").schema
    for m in measures:
        schema = schema.add(m, "long")
    return rows.mapInPandas(judged, schema.add("base_failed", "boolean").add("kept", "boolean"))
