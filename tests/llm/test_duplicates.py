"""Near duplicates and repeated passages against comparisons of all pairs and all windows."""

from __future__ import annotations

import random

from ledgerlens.llm import near_duplicates
from ledgerlens.llm.near_duplicates import near_duplicate_groups
from ledgerlens.llm.repeated_passages import repeated_passages


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefgh") for _ in range(4)) for _ in range(n)]


def edited(base: list[str], seed: int, changes: int) -> list[str]:
    rng, copy = random.Random(seed), list(base)
    for _ in range(changes):
        copy[rng.randrange(len(copy))] = f"x{rng.random()}"
    return copy


def shingles(text: str | None) -> frozenset:
    found = (text or "").encode().lower().split()
    if len(found) < 5:
        return frozenset([tuple(found)] if found else [])
    return frozenset(tuple(found[i : i + 5]) for i in range(len(found) - 4))


def brute_groups(texts: list[str | None]) -> dict[int, tuple[int, int]]:
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return {i: (len(s), group[i]) for i, s in enumerate(sets)}


ODD_TEXTS = [None, "", " \n\t ", "one", "One", "one two", "a b c d", "A b  c\nd", "a b c d e", "é è", "É è", "a b c d e f"]


def near_copies() -> list[str | None]:
    texts = list(ODD_TEXTS)
    for size in (8, 30, 120, 900):
        base = words(size, size)
        texts += [" ".join(edited(base, seed, seed % (2 + size // 40))) for seed in range(12)]
        texts += [" ".join(base), " ".join(base).upper(), " ".join(base + words(1, size // 5)), " ".join(base[size // 8 :])]
    passage = words(99, 60)
    texts += [" ".join(words(1000 + i, 40) + passage + words(2000 + i, 10)) for i in range(20)]
    return texts


def test_groups_equal_those_of_all_pairs(documents):
    texts = near_copies()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(documents(texts)).collect()}
    assert got == brute_groups(texts)


def test_groups_cut_into_blocks_lose_no_link(documents, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 4)
    texts = near_copies()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(documents(texts)).collect()}
    assert got == brute_groups(texts)


def test_no_documents_give_no_groups_and_no_passages(documents):
    empty = documents(["a"]).where("false")
    assert near_duplicate_groups(empty).collect() == []
    assert repeated_passages(empty).collect() == []


def brute_passages(texts: list[str | None], least: int) -> set[tuple[int, int, int]]:
    split = [(t or "").encode().split() for t in texts]
    where: dict[tuple, set[int]] = {}
    for i, found in enumerate(split):
        for j in range(len(found) - least + 1):
            where.setdefault(tuple(found[j : j + least]), set()).add(i)
    spans = set()
    for i, found in enumerate(split):
        start = end = None
        for j in range(len(found) - least + 1):
            if len(where[tuple(found[j : j + least])]) > 1:
                if end is None or j > end:
                    if end is not None:
                        spans.add((i, start, end))
                    start = j
                end = j + least
        if end is not None:
            spans.add((i, start, end))
    return spans


def test_passages_equal_those_of_all_windows(documents):
    shared, other = words(5, 80), words(6, 50)
    texts = [
        *ODD_TEXTS,
        " ".join(words(10, 30) + shared + words(11, 30)),
        " ".join(shared[:49] + words(12, 30)),
        " ".join(shared[:50]),
        " ".join(words(13, 5) + shared[20:75] + other),
        " ".join(other + shared),
        " ".join(other * 3),
        "\n".join(words(14, 300)),
        " ".join(words(14, 300)),
        " ".join(["same"] * 200),
        " ".join(["same"] * 120),
        " ".join(words(15, 60) * 2),
    ]
    got = repeated_passages(documents(texts)).collect()
    assert {(r.doc_id, r.start, r.end) for r in got} == brute_passages(texts, 50)
    firsts = {r.doc_id: r.first_doc_id for r in got}
    assert firsts[len(ODD_TEXTS)] == len(ODD_TEXTS) and firsts[len(ODD_TEXTS) + 2] == len(ODD_TEXTS)
