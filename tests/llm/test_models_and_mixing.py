"""Toxicity, URL verdicts, source mixing, vector search and the whole pipeline."""

from __future__ import annotations

import random

import corpus_pipeline
import numpy as np
import pytest
from helpers import data
from pyspark.sql import functions as F

from ledgerlens.llm import vector_search
from ledgerlens.llm.mixing import mix_sources
from ledgerlens.llm.queries import URL_RULES
from ledgerlens.llm.toxicity import fit_toxicity, score_toxicity
from ledgerlens.llm.url_filter import UrlRule, filter_urls
from ledgerlens.llm.vector_search import top_k, whole_vectors


def test_toxicity_on_held_out_labels(spark):
    docs = spark.read.parquet(data("sf0.1/documents.parquet"))
    labels = spark.read.parquet(data("sf0.1/labels.parquet"))
    held_out = F.expr("crc32(cast(doc_id AS string)) % 5 = 0")
    scored = score_toxicity(docs.select("doc_id", "text"), fit_toxicity(docs, labels.where(~held_out)))
    found = {
        (r["toxic"], r["predicted"]): r["count"]
        for r in scored.join(labels.where(held_out), "doc_id").groupBy("toxic", (F.col("toxicity") >= 0.5).alias("predicted")).count().collect()
    }
    hits, missed, false_alarms = found[1, True], found.get((1, False), 0), found.get((0, True), 0)
    assert hits / (hits + missed) > 0.8 and hits / (hits + false_alarms) > 0.9


def test_toxicity_of_word_pairs(spark, documents):
    # Made-up texts: each marked word is as common in toxic as in clean texts, only some pairs of them are toxic.
    rng = random.Random(1)
    pairs = [(rng.choice("ab"), rng.choice("cd")) for _ in range(900)]
    docs = documents([" ".join([*(f"w{rng.randrange(300)}" for _ in range(10)), f"x{a}", f"x{b}"]) for a, b in pairs])
    toxic = [int((a == "a") == (b == "c")) for a, b in pairs]
    model = fit_toxicity(docs, spark.createDataFrame(list(enumerate(toxic[:600])), "doc_id long, toxic int"))
    scores = {r.doc_id: r.toxicity for r in score_toxicity(docs, model).collect()}
    assert sum((scores[i] >= 0.5) == toxic[i] for i in range(600, 900)) > 270


def test_toxicity_without_usable_labels(spark, documents):
    docs = documents([None, "", "some text"])
    for rows in ([], [(0, 0), (1, 0), (2, None)], [(None, 1)]):
        model = fit_toxicity(docs, spark.createDataFrame(rows, "doc_id long, toxic int"))
        assert [r.toxicity for r in score_toxicity(docs, model).collect()] == [0.0] * 3


def test_urls_beyond_the_rules_are_judged_like_similar_ones(spark):
    # Made-up addresses: rules block every .net site with tracking parameters and allow plain .com pages.
    rng = random.Random(6)
    rules = (UrlRule("allow", "com"), UrlRule("block", "ads.net"))
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    plain = lambda host: f"https://{word()}.{host}/{word()}/{word()}"
    tracked = lambda host: f"https://{word()}.{host}/{rng.randrange(10**9)}?id={rng.randrange(10**9)}&from={word()}"
    urls = [plain("com") for _ in range(300)] + [tracked("ads.net") for _ in range(300)]
    beyond = [(plain("org"), "allow") for _ in range(50)] + [(tracked("org"), "block") for _ in range(50)]
    rows = [(u, "x", "y", 1.0) for u in urls + [u for u, _ in beyond]]
    pages = spark.createDataFrame(rows, "url string, features string, suffix string, label double")
    got = {r.url: r for r in filter_urls(pages, rules, max_examples=400).collect()}
    assert sum(got[u].verdict == wanted for u, wanted in beyond) >= 95
    assert {(r.features, r.suffix, r.label) for r in got.values()} == {("x", "y", 1.0)}


def test_url_hosts_paths_and_rules(spark):
    urls = {
        "https://WWW.Example.com/en/a?x=/es/": ("www.example.com", "/en/a", "www.example.com/en/", "allow"),
        "http://blog.example.com/en/": ("blog.example.com", "/en/", "example.com/en/", "block"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://a.net/es/1#top": ("a.net", "/es/1", "net/es/", "block"),
        "http://a.com": ("a.com", "", None, None),
        "http://a.org/x://b.com/en/": ("a.org", "/x://b.com/en/", None, None),
        "no scheme": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, u, "extra") for i, u in enumerate(urls)], "page_id int, url string, verdict string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(pages, URL_RULES).collect()}
    for url, wanted in urls.items():
        assert got[url][:3] == wanted[:3]
        assert got[url][3] == wanted[3] if wanted[3] else got[url][3] in ("allow", "block")
    assert filter_urls(pages.where("false"), URL_RULES).collect() == []


def test_mix_meets_targets(documents):
    rng = random.Random(5)
    texts = [(" ".join("w" * rng.randint(1, 300)), ("b", "a", "c", None)[i % 4]) for i in range(400)]
    texts += [(None, "a"), ("", "d"), ("x " * 50, "a"), ("x " * 50, "a")]
    docs = documents(texts)
    rows = mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert len(rows) == len(texts) and all(0 <= r.copies <= 2 for r in rows)
    sizes, taken, targets = {}, {}, {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r.copies * r["size"]
        targets[r.source] = r.target
    # Weights 5, 2, 1, 5, 2 for a, b, c, d and null; d has no words, a reaches its limit of twice its size.
    rest = 1.5 * sum(sizes.values()) - 2 * sizes["a"]
    wanted = {"a": 2 * sizes["a"], "b": rest * 2 / 5, "c": rest / 5, "d": 0, None: rest * 2 / 5}
    assert targets == pytest.approx(wanted)
    assert all(abs(taken[s] - wanted[s]) <= 0.01 * wanted[s] for s in wanted)
    again = {r.doc_id: r.copies for r in mix_sources(docs.repartition(7)).collect()}
    assert again == {r.doc_id: r.copies for r in rows}


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_VECTORS", 100)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 10)
    monkeypatch.setattr(vector_search, "LEAF_VECTORS", 8)
    rng = np.random.default_rng(2)
    values = rng.normal(size=(400, 6)).round(1)
    values[200:220] = values[0]
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    rows += [(1000, None), (1001, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (1002, [float("nan")] * 6), (1003, [float("inf")] * 6)]
    vectors = whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "embedding", 256)
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_k(vectors, vectors.where("vec_id % 20 = 0"), 5).collect()}
    whole = np.floor(256 * values.astype(np.float32).astype(float)).astype(int)
    wanted = {}
    for q in range(0, 400, 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]
        wanted |= {(q, k + 1): (i, scores[i]) for k, i in enumerate(best)}
    assert got == wanted
    few = vectors.where("vec_id < 3")
    assert sorted(r["rank"] for r in top_k(few, few.where("vec_id = 0"), 5).collect()) == [1, 2]
    uneven = spark.createDataFrame([(0, [2, 3]), (1, []), (2, [1]), (3, [1, 1, 9])], "vec_id long, vector array<long>")
    assert [(r.vec_id, r.score) for r in top_k(uneven, uneven.where("vec_id = 0"), 5).orderBy("rank").collect()] == [(3, 5), (2, 2), (1, 0)]


def test_every_stage_takes_effect(spark, documents):
    prose = [" ".join(random.Random(i).choices("red green blue cyan gold pink grey teal".split(), k=40)) for i in range(30)]
    docs = documents([*(f"menu\n{p}" for p in prose), f"menu\n{prose[0]}", None, ""]).drop("n")
    folder = data("sf0.001")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
    lines = corpus_pipeline.drop_repeated_lines(spark, docs, folder)
    assert lines.where("text LIKE '%menu%'").count() == 0
    copies = corpus_pipeline.drop_near_duplicates(spark, lines, folder)
    assert sorted(r.doc_id for r in copies.collect()) == [*range(30), 31, 32]


def test_pipeline_runs_to_the_end(spark):
    tokens = corpus_pipeline.run(spark, data("sf0.001"))
    assert tokens.columns == ["doc_id", "source", "token_ids"] and tokens.count() > 100
