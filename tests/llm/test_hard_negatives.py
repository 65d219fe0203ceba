"""Hard negatives against plain Python integers; the vectors are made up for these tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from invlint.llm import hard_negatives

SCHEMA = "vec_id bigint, embedding array<double>, label int, id string, score int"


def _rows(spread: float, size: int) -> list[tuple]:
    rng = random.Random(7)
    out = []
    for i in range(300):
        vector = [rng.gauss(0.4, 1) * spread for _ in range(size)]
        out.append((i, out[-1][1] if i % 9 == 1 and out[-1][1] else vector, rng.choice([0, 0, 1, 2])))
    out[20] = (20, None, 1)
    out[30] = (30, [1.0, None], 1)
    out[40] = (40, [math.nan] + [1.0] * (size - 1), 1)
    out[50] = (50, [math.inf], 0)
    out[60] = (60, out[61][1], None)
    out[70] = (70, out[71][1][:1], 0)
    out[80] = (80, [], 0)
    return out + [(None, [1.0], 0), out[100], out[100], (90, out[91][1], 5)]


def _wanted(rows: list[tuple], scale: float) -> list[tuple]:
    known = {}
    for i, vector, label in rows:
        if i is None or label is None or vector is None or not all(x is not None and math.isfinite(x) for x in vector):
            continue
        item = (label, [math.floor(scale * x) for x in vector])
        known[i] = min(known.get(i, item), item)
    out = []
    for a, (label, vector) in known.items():
        if a % 10:
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, other)), i, of) for i, (of, other) in known.items() if i != a)
        for ps, p, _ in [s for s in scores if s[2] == label][:5]:
            window = [s for s in scores if s[2] != label and -30 * ps <= -100 * s[0] <= -90 * ps]
            out += [(a, p, rank, i, -ps, -s) for rank, (s, i, _) in enumerate(window[:10], 1)]
    return sorted(out)


@pytest.mark.parametrize("spread, size, cells", [(0.2, 5, False), (0.2, 70, True), (2e5, 3, True)])
def test_negatives_are_those_of_plain_integers(spark, monkeypatch, spread, size, cells):
    if cells:
        monkeypatch.setattr(hard_negatives, "_CELL_ANCHORS", 9)
        monkeypatch.setattr(hard_negatives, "_CELL_ROWS", 60)
    rows = _rows(spread, size)
    vectors = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(4)
    got = hard_negatives.mine_hard_negatives(spark, vectors, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == _wanted(rows, 256.0)


def test_empty_tables_and_scores_too_large(spark):
    vectors = spark.createDataFrame([(1, [1e12], 0, "x", 1), (2, [1.0], 1, "x", 1)], SCHEMA)
    assert hard_negatives.mine_hard_negatives(spark, vectors.where("false"), F.lit(True)).count() == 0
    assert hard_negatives.mine_hard_negatives(spark, vectors.where("vec_id = 2"), F.lit(None).cast("boolean")).count() == 0
    with pytest.raises(ValueError):
        hard_negatives.mine_hard_negatives(spark, vectors, F.lit(True))


@pytest.mark.parametrize("most", [3, 10**6, 2**29])
def test_products_by_residues_are_exact(most):
    rng = np.random.default_rng(1)
    a, b = rng.integers(-most, most, (7, 150)), rng.integers(-most, most, (9, 150))
    a[0] = b[0] = most
    if most == 2**29:
        a, b = a[:, :3], b[:, :3]
    want = [[sum(int(x) * int(y) for x, y in zip(r, s)) for s in b] for r in a]
    primes = hard_negatives.primes_for(a.shape[1] * most**2)
    assert hard_negatives.exact_products(a, b, primes).tolist() == want


def test_percentages_are_exact():
    scores = np.array([-(2**61), -101, -1, 0, 1, 99, 2**61 + 7])
    assert hard_negatives.percent_of(scores, 90, False).tolist() == [90 * int(s) // 100 for s in scores]
    assert hard_negatives.percent_of(scores, 30, True).tolist() == [-(-30 * int(s) // 100) for s in scores]
