"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up the weights of single words and misses pairs that are
only toxic together, such as an insult beside a mention of a group. A
factorization machine also gives every term a short vector and adds the inner
product of the vectors of every pair of terms in a text, which costs no more
than one pass over its terms.

Terms are hashed to a fixed number of buckets, and the model learns from all of
them. Those that tell toxic from clean texts on their own count more, so a long
text does not drown a few telling words in thousands of neutral ones.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import few_of, stored
from ledgerlens.llm.text_hashes import NON_ALPHANUMERIC, positions, word_batches

TERM_BUCKETS = 1 << 16


@dataclass
class ToxicityModel:
    """Weights of a factorization machine, one and a short vector for each hash bucket."""

    intercept: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, rows: np.ndarray, columns: np.ndarray, n_rows: int) -> np.ndarray:
        """Probability of toxicity of each row, whose distinct terms are ``columns``."""
        size = np.maximum(np.bincount(rows, minlength=n_rows), 1)
        linear = np.bincount(rows, self.weights[columns], n_rows) / np.sqrt(size)
        pairs = np.zeros(n_rows)
        for factor in self.factors.T:
            value = factor[columns]
            pairs += np.bincount(rows, value, n_rows) ** 2 - np.bincount(rows, value**2, n_rows)
        return 1 / (1 + np.exp(-np.clip(self.intercept + linear + pairs / size / 2, -500, 500)))


def hashed_terms(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Groups of texts as (first row, rows, row of each distinct term, its bucket)."""
    for at, words in word_batches(batch, separators=NON_ALPHANUMERIC, lower=True):
        n = len(words.counts)
        columns = (words.hashes % np.uint64(TERM_BUCKETS)).astype(np.int64)
        pairs = np.unique(np.repeat(np.arange(n), words.counts) * TERM_BUCKETS + columns)
        yield at, n, pairs // TERM_BUCKETS, pairs % TERM_BUCKETS


def term_scales(toxic: np.ndarray, first: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """How much each bucket counts: 1, and more the further its shares of toxic and clean texts lie apart."""
    labels = np.repeat(toxic, np.diff(first))
    in_toxic, in_clean = (np.bincount(terms, x, TERM_BUCKETS) for x in (labels, 1 - labels))
    n_toxic, n_clean = toxic.sum(), (1 - toxic).sum()
    share = (in_toxic + in_clean + 1) / (len(toxic) + 2)
    errors = np.sqrt(share * (1 - share) * (1 / n_toxic + 1 / n_clean))
    strength = np.abs(in_toxic / n_toxic - in_clean / n_clean) / errors
    return 1 + 10 * np.maximum(strength - 3, 0) * (in_toxic + in_clean > 1)


def fitted_machine(toxic: np.ndarray, first: np.ndarray, terms: np.ndarray, factors: int, seed: int, steps: int = 400) -> ToxicityModel:
    """Adam on random batches of texts; text i has the distinct ``terms[first[i]:first[i + 1]]``."""
    rng = np.random.default_rng(seed)
    scales = term_scales(toxic, first, terms)
    # Column 0 holds the linear weights.
    model = np.hstack([np.zeros((TERM_BUCKETS, 1)), rng.normal(0, 0.05, (TERM_BUCKETS, factors))])
    mean, square = np.zeros_like(model), np.zeros_like(model)
    intercept = np.log(toxic.mean() / (1 - toxic.mean()))
    for _ in range(steps):
        picked = rng.choice(len(toxic), min(256, len(toxic)), replace=False)
        counts = first[picked + 1] - first[picked]
        rows, columns = np.repeat(np.arange(len(picked)), counts), terms[positions(first[picked], counts)]
        x = scales[columns] / np.sqrt(counts[rows])
        values = model[columns] * x[:, None]
        sums = np.stack([np.bincount(rows, v, len(picked)) for v in values.T], 1)
        squares = np.bincount(rows, (values[:, 1:] ** 2).sum(1), len(picked))
        raw = intercept + sums[:, 0] + ((sums[:, 1:] ** 2).sum(1) - squares) / 2
        error = (1 / (1 + np.exp(-np.clip(raw, -500, 500))) - toxic[picked]) / len(picked)
        slopes = np.hstack([np.ones((len(rows), 1)), sums[rows, 1:] - values[:, 1:]]) * (error[rows] * x)[:, None]
        used, place = np.unique(columns, return_inverse=True)
        gradient = np.stack([np.bincount(place, s, len(used)) for s in slopes.T], 1) + 0.001 * model[used] / len(picked)
        mean[used] = 0.9 * mean[used] + 0.1 * gradient
        square[used] = 0.99 * square[used] + 0.01 * gradient**2
        model[used] -= 0.05 * mean[used] / (np.sqrt(square[used]) + 1e-8)
        intercept -= 0.05 * error.sum()
    model *= scales[:, None]
    return ToxicityModel(float(intercept), model[:, 0], model[:, 1:])


def training_sample(labels: DataFrame, max_rows: int) -> DataFrame:
    """At most ``max_rows`` labelled documents, the same ones in every run, as ``doc_id, toxic``."""
    usable = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return few_of(usable, "doc_id", max_rows)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, factors: int = 4, seed: int = 7
) -> ToxicityModel | float:
    """A model of ``labels.toxic`` from the texts of ``docs``.

    Learns from at most ``max_rows`` labelled documents. Returns the share of
    toxic labels (0 without any) instead of a model when the labels do not hold
    both classes.
    """

    def term_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
            for at, n, rows, columns in hashed_terms(batch):
                ends = np.searchsorted(rows, np.arange(n + 1))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(columns, pa.int32()))
                yield pa.record_batch({"toxic": pa.array(toxic[at : at + n], pa.int32()), "terms": lists})

    sample = F.broadcast(training_sample(labels, max_rows))  # max_rows ids and labels at most
    texts = docs.select("doc_id", "text").join(sample, "doc_id").select("toxic", "text")
    rows = stored(texts.mapInArrow(term_rows, "toxic int, terms array<int>"), "toxicity-sample")
    sizes = {r["toxic"]: r["n"] for r in rows.groupBy((F.col("toxic") > 0).cast("int").alias("toxic")).agg(F.count("*").alias("n")).collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic or not n_clean:
        return float(n_toxic > 0)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        toxic = (table["toxic"].to_numpy() > 0).astype(float)
        lists = table["terms"].combine_chunks()
        first = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
        model = fitted_machine(toxic, first, pc.list_flatten(lists).to_numpy(), factors, seed)
        yield pa.record_batch({"model": pa.array([pickle.dumps(model)], pa.binary())})

    # The sample is bounded, so one task fits the model; sorted, so that it is the same in every run.
    sample_rows = rows.coalesce(1).sortWithinPartitions("toxic", "terms")
    return pickle.loads(sample_rows.mapInArrow(fit, "model binary").first()["model"])


def score_toxicity(docs: DataFrame, model: ToxicityModel | float) -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1, for each whole text.

    A null or empty text gets the score of a text without any term.
    """
    if not isinstance(model, ToxicityModel):
        return docs.withColumn("toxicity", F.lit(float(model)))
    fields = [f for f in docs.schema.fields if f.name != "toxicity"]
    schema = docs.select([f.name for f in fields]).withColumn("toxicity", F.lit(0.0)).schema

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.empty(batch.num_rows)
            for at, n, rows, columns in hashed_terms(batch):
                scores[at : at + n] = model.scores(rows, columns, n)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "toxicity"])

    return docs.select([f.name for f in fields]).mapInArrow(scored, schema)
