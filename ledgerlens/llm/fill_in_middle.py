"""Fill-in-the-middle training texts: a middle part is cut out and moved behind the rest.

Texts are cut between units (code points, or whatever a pattern matches), but
a string is addressed by code points. An indexable skip list leads from one to
the other: its bottom lane has a node for every unit, each express lane above
it a node for every few nodes below, and every node carries its width in units
and in code points. A cut is found by running along the top lane as long as the
units passed do not exceed the wanted rank, then going on one lane lower; the
code points passed on the way are the exact place in the string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARK = "<[PSM]>"
#: Of 100 texts, so many stay plain, and of 100 others, so many start with their suffix.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20
#: Nodes of one lane that the lane above skips at once.
SKIP = 16


class SkipList:
    """The units of one text; ``widths`` has the code points of each."""

    def __init__(self, widths: np.ndarray):
        self.n_units = len(widths)
        self.lanes = [(np.ones(len(widths), np.int64), widths)]
        while len(self.lanes[-1][0]) > SKIP:
            starts = np.arange(0, len(self.lanes[-1][0]), SKIP)
            self.lanes.append(tuple(np.add.reduceat(widths, starts) for widths in self.lanes[-1]))

    def place(self, rank: int) -> int:
        """The number of code points before unit ``rank``, counted from 0; for the number of units, the text's length."""
        node = units = points = 0
        for unit_widths, point_widths in reversed(self.lanes):
            node *= SKIP
            while node < len(unit_widths) and units + unit_widths[node] <= rank:
                units += int(unit_widths[node])
                points += int(point_widths[node])
                node += 1
        return points


def unit_widths(text: str, unit: regex.Pattern | None) -> np.ndarray:
    """Code points of each unit of ``text``; what lies between two matches belongs to the one before, at the start to the first."""
    if unit is None:
        return np.ones(len(text), np.int64)
    starts = [m.start() for m in unit.finditer(text) if m.end() > m.start()]
    return np.diff([0, *starts[1:], len(text)]) if text else np.empty(0, np.int64)


def draw(group: int, doc_id: str, seed: int) -> Column:
    """A number below 2**32 that depends on the document and ``seed`` alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(doc_id).cast("string")), 256)
    return F.conv(F.substring(digest, 8 * group + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, unit: str | None = None, seed: int = 1, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with ``text`` rearranged, and ``n_units``, ``form``, ``prefix_chars`` and ``middle_chars``.

    ``unit`` is a pattern whose matches are never cut (default: code points).
    ``form`` is ``psm`` for prefix, suffix, middle, each behind its mark;
    ``spm`` for suffix, prefix, middle; ``plain`` for texts left as they are.
    These are a tenth of all, and the empty ones and those that have a mark of
    their own. A null text counts as empty and comes back so. Documents of one
    id are cut alike. Earlier columns of the four names are replaced.
    """
    pattern = regex.compile(unit) if unit else None

    @F.pandas_udf("n_units long, first long, second long")
    def cuts(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, ones, others in batches:
            found = []
            for own, *draws in zip(texts, ones, others):
                units = SkipList(unit_widths(own, pattern))
                found.append((units.n_units, *sorted(units.place(d % (units.n_units + 1)) for d in draws)))
            yield pd.DataFrame(found, columns=["n_units", "first", "second"])

    own = F.coalesce(text, F.lit(""))
    plain = (own == "") | own.rlike(MARK) | (draw(2, doc_id, seed) % 100 >= 100 - PLAIN_PERCENT)
    form = F.when(plain, "plain").when(draw(3, doc_id, seed) % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm")
    at = docs.withColumns({"_form": form, "_cut": cuts(own, draw(0, doc_id, seed), draw(1, doc_id, seed))})
    first, second = F.col("_cut.first").cast("int"), F.col("_cut.second").cast("int")
    prefix = F.concat(F.lit(PREFIX), F.substring(own, F.lit(1), first))
    middle = F.concat(F.lit(MIDDLE), F.substring(own, first + 1, second - first))
    suffix = F.concat(F.lit(SUFFIX), F.substring(own, second + 1, F.length(own)))
    moved = (
        F.when(F.col("_form") == "psm", F.concat(prefix, suffix, middle))
        .when(F.col("_form") == "spm", F.concat(suffix, prefix, middle))
        .otherwise(own)
    )
    cut = F.col("_form") != "plain"
    added = {
        "n_units": F.col("_cut.n_units"),
        "form": F.col("_form"),
        "prefix_chars": F.when(cut, F.col("_cut.first")),
        "middle_chars": F.when(cut, F.col("_cut.second") - F.col("_cut.first")),
    }
    kept = [moved.alias(text) if c == text else F.col(c) for c in docs.columns if c not in added]
    return at.select(*kept, *(value.alias(name) for name, value in added.items()))


def restore(moved: DataFrame, text: str = "text") -> DataFrame:
    """``moved``, a result of ``fill_in_middle``, with each ``text`` as it was before."""
    parts = F.split(text, MARK)
    order = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    back = F.col(text)
    for form, places in order.items():
        back = F.when(F.col("form") == form, F.concat(*(F.get(parts, F.lit(i)) for i in places))).otherwise(back)
    return moved.withColumn(text, back)


def moved_digests(moved: DataFrame) -> DataFrame:
    """Per document, where it was cut, and digests of the text rearranged and restored."""
    both = restore(moved.withColumn("_moved", F.col("text")))
    return both.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("_moved", 256).alias("output_sha256"),
        F.sha2("text", 256).alias("restored_sha256"),
    )
