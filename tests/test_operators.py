"""Operators against brute force on small inputs the tests build."""

from __future__ import annotations

import itertools
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.components import connected_components
from ledgerlens.operators.ids import fresh_ids
from ledgerlens.operators.ranking import global_rank
from ledgerlens.operators.similarity import deletion_hashes, edit_distance_pairs, jaccard_pairs
from ledgerlens.operators.spread import few_of_keys, lookup_join
from ledgerlens.session import checkpoint_root


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def mutate(rng: random.Random, word: str, edits: int) -> str:
    chars = list(word)
    for _ in range(edits):
        op = rng.choice("ids")
        pos = rng.randrange(len(chars) + (op == "i"))
        if op == "i":
            chars.insert(pos, rng.choice("abcé "))
        elif op == "d" and len(chars) > 1:
            del chars[min(pos, len(chars) - 1)]
        else:
            chars[min(pos, len(chars) - 1)] = rng.choice("xyzö")
    return "".join(chars)


def test_edit_distance_pairs_equal_brute_force(spark):
    rng = random.Random(5)
    seeds = ["total revenue", "net income", "operating expense", "kas bersih – neto", "laba", "abc"]
    words = set(seeds)
    for s in seeds:
        for _ in range(6):
            words.add(mutate(rng, s, rng.randint(1, 4)))
    words = sorted(w for w in words if len(w) >= 3)
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = {(r["a"], r["b"]) for r in edit_distance_pairs(df, "w", 2).collect()}
    expected = {(a, b) for a, b in itertools.combinations(words, 2) if levenshtein(a, b) <= 2}
    assert got == expected


def test_jaccard_pairs_equal_brute_force(spark):
    rng = random.Random(9)
    base = list(range(40))
    sets = {}
    for e in range(30):
        kept = [t for t in base if rng.random() < (0.97 if e % 3 else 0.6)]
        sets[f"e{e:02d}"] = set(kept[: rng.randint(5, 40)])
    rows = [(e, f"t{t}") for e, ts in sets.items() for t in ts]
    df = spark.createDataFrame(rows, "e string, t string")
    got = {(r["a"], r["b"]) for r in jaccard_pairs(df, "e", "t", 0.9).collect()}
    expected = {
        (a, b)
        for a, b in itertools.combinations(sorted(sets), 2)
        if len(sets[a] | sets[b]) and len(sets[a] & sets[b]) >= 0.9 * len(sets[a] | sets[b]) - 1e-9
    }
    assert got == expected


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_jaccard_pairs_of_frequent_tokens(spark, threshold):
    rng = random.Random(4)
    sets = [set(rng.sample(range(30), rng.randint(1, 25))) for _ in range(60)]
    sets += [s ^ {rng.randrange(30)} for s in sets] + sets[:5] + [{1}, {2}, {1, 2}]
    sets = {e: s for e, s in enumerate(sets) if s}
    df = spark.createDataFrame([(e, t) for e, s in sets.items() for t in s] * 2, "e int, t int")
    got = sorted(tuple(r)[:5] for r in jaccard_pairs(df, "e", "t", threshold).collect())
    assert got == [
        (a, b, len(sets[a]), len(sets[b]), len(sets[a] & sets[b]))
        for a, b in itertools.combinations(sets, 2)
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]) - 1e-9
    ]


def test_a_long_common_part_makes_no_candidates():
    label = "segment capital expenditure of unit "
    hashes = [set(deletion_hashes(label + x, 2)) for x in ("0417", "0471", "9352")]
    assert hashes[0] & hashes[1]
    assert not hashes[0] & hashes[2]


def test_connected_components_equal_union_find(spark):
    rng = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(70)]
    edges += [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(100, 119)]  # a long chain
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups: dict[str, list[str]] = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    expected = {n: min(members) for members in groups.values() for n in members}
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "src string, dst string"),
    )
    assert {r["node"]: r["component"] for r in got.collect()} == expected


def test_global_rank_equals_full_sort_with_ties_and_nulls(spark):
    rng = random.Random(1)
    rows = [(f"t{i:03d}", rng.choice([None, 0.0, 5.0, 5.0, -2.5, rng.uniform(-100, 100)])) for i in range(300)]
    df = spark.createDataFrame(rows, "ticker string, total double")
    got = global_rank(df, "total", [F.desc_nulls_last("total"), F.asc("ticker")], n_ranges=7)
    order = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0.0), r[0]))
    assert {r["ticker"]: r["rank"] for r in got.collect()} == {t: i + 1 for i, (t, _) in enumerate(order)}
    ascending = global_rank(df, "total", [F.asc_nulls_first("total"), F.asc("ticker")], descending=False, n_ranges=5)
    order = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0.0, r[0]))
    assert {r["ticker"]: r["rank"] for r in ascending.collect()} == {t: i + 1 for i, (t, _) in enumerate(order)}


@pytest.mark.parametrize("held", [500_000, 1])
def test_lookup_join_moves_facts_only_for_a_large_lookup(spark, monkeypatch, held):
    monkeypatch.setattr("ledgerlens.operators.spread.HELD_ROWS", held)
    facts = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), (None, 3)], "k string, n int")
    joined = lookup_join(facts, spark.createDataFrame([("a", True), ("c", True)], "k string, known boolean"), "k", ["n"])
    assert sorted(map(tuple, joined.collect()), key=repr) == sorted([("a", 1, True), ("a", 1, True), ("b", 2, None), (None, 3, None)], key=repr)
    assert ("_part" in joined._jdf.queryExecution().toString()) == (held == 1)


def test_rows_with_rare_keys_are_found_before_others_move(spark):
    rows = spark.range(2000).selectExpr("CASE WHEN id % 50 > 0 THEN id % 500 END AS k", "cast(id % 3 AS string) AS kind", "id")
    keys = spark.createDataFrame([(7, "1"), (8, "0"), (600, "0"), (None, "1")], "k long, kind string")
    found = few_of_keys(rows, keys, ["k", "kind"])
    assert sorted(r.id for r in found.collect()) == [i for i in range(2000) if i % 50 and (i % 500, i % 3) in ((7, 1), (8, 0))]
    joins = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line]
    assert len(joins) == 2 and "getbit" in joins[1]


def test_numbering_rows_stores_no_copy_of_them(spark):
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(root.rglob("*"))
    rows = fresh_ids(spark.range(5).selectExpr("id AS k"), 10, ["k"])
    assert sorted(r.id for r in rows.collect()) == [11, 12, 13, 14, 15]
    assert set(root.rglob("*")) == before
