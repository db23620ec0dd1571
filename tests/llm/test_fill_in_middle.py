"""Fill-in-the-middle texts against plain Python, and their way back."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import regex

from ledgerlens.llm.fill_in_middle import SkipList, fill_in_middle, moved_digests, restore, unit_widths


def plain_move(doc_id: int, text: str) -> tuple:
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or regex.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return "plain", None, None, text
    if h[3] % 100 < 20:
        return "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_cuts_equal_plain_python(documents):
    rng = random.Random(1)
    texts = [None, "", "a", "<P>", "x<M>y", "<" * 40, "P><S" * 9, "é😀\n" * 50_000]
    texts += ["".join(rng.choices("ab é😀\n<P>SM", k=rng.randrange(80))) for _ in range(300)]
    docs = documents(texts)
    moved = fill_in_middle(docs)
    rows = {r.doc_id: r for r in moved.collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.form, r.prefix_chars, r.middle_chars, r.text) == plain_move(i, text or "")
        assert r.n_units == len(text or "") and r.n == "extra"
    assert {r.form for r in rows.values()} == {"plain", "psm", "spm"}
    assert [r.text for r in restore(moved).orderBy("doc_id").collect()] == [x or "" for x in texts]
    for r in moved_digests(moved).collect():
        assert r.output_sha256 == hashlib.sha256(rows[r.doc_id].text.encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
    assert fill_in_middle(docs.where("false")).collect() == []


def test_words_are_never_cut(documents):
    texts = [" ".join(f"word{k}" for k in range(i)) for i in range(60)]
    moved = fill_in_middle(documents(texts), unit=r"\S+")
    for r in moved.where("form <> 'plain'").collect():
        prefix, middle = texts[r.doc_id][: r.prefix_chars], texts[r.doc_id][r.prefix_chars :][: r.middle_chars]
        assert r.n_units == r.doc_id
        assert all(part == "" or part[-1] == " " or texts[r.doc_id].endswith(part) for part in (prefix, middle))
    assert [r.text for r in restore(moved).orderBy("doc_id").collect()] == texts


def test_every_rank_is_reached():
    rng = np.random.default_rng(1)
    for n in (0, 1, 15, 16, 17, 256, 257, 5000):
        widths = rng.integers(1, 9, n)
        units = SkipList(widths)
        assert [units.place(rank) for rank in range(n + 1)] == [0, *np.cumsum(widths)]
    assert unit_widths("  a bb  ", regex.compile(r"\S+")).tolist() == [4, 4]
