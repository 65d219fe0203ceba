"""Candidate pairs of similar sets: none missed, and few where sets only have common elements."""

import random

from invlint.operators.similar_sets import may_be_similar


def _pairs(spark, sets, num=4, den=5):
    frame = spark.createDataFrame(list(enumerate(map(list, sets))), "id bigint, elements array<bigint>")
    return {(r["a"], r["b"]) for r in may_be_similar(frame, num, den).collect()}


def test_no_similar_pair_is_missed(spark):
    draw = random.Random(5)
    sets = []
    for size in [*range(1, 45), 70, 130]:
        one = {draw.getrandbits(62) for _ in range(size)}
        sets.append(one)
        for gone, new in ((0, 0), (size // 10, size // 10), (size // 5, 0), (0, size // 4), (size // 18, size // 8)):
            sets.append(set(draw.sample(sorted(one), size - gone)) | {draw.getrandbits(62) for _ in range(new)})
    similar = {
        (a, b) for b in range(len(sets)) for a in range(b) if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    }
    assert len(similar) > 300
    assert similar <= _pairs(spark, sets)


def test_sets_with_one_common_half_are_not_all_paired(spark):
    draw = random.Random(6)
    common = {draw.getrandbits(62) for _ in range(15)}
    sets = [common | {draw.getrandbits(62) for _ in range(15)} for _ in range(300)]
    assert len(_pairs(spark, sets)) < 50
