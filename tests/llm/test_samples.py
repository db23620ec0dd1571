from __future__ import annotations

import pytest

from ledgerlens.llm.storage import few_of


@pytest.mark.parametrize("n, most", [(0, 5), (5, 5), (6, 5), (5_000, 1_000), (5_000, 0)])
def test_samples_have_their_size_and_are_the_same_again(spark, n, most):
    rows = spark.range(n).repartition(3)
    first = {r.id for r in few_of(rows, "id", most).collect()}
    assert len(first) == min(n, most) and first == {r.id for r in few_of(rows.repartition(2), "id", most).collect()}
