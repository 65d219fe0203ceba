"""Phrase statistics against a plain count of every phrase; the texts are made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from invlint.llm import collocations


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    words = ["the", "THE", "a", "é", "ß", "x-y", "of", "Big", "city", "z"] + [f"w{i}" for i in range(30)]
    out = [(None, None, "a"), (1, None, "b"), (2, "", None), (2, "", None), (3, " .,;\n\t", "a"), (4, "one", "und")]
    for i in range(120):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ","]) for _ in range(rng.choice([1, 5, 90])))
        out.append((i, text + " new york city hall " * rng.randrange(3), rng.choice(["a", "a", "b", None])))
    return out + [(500, "the the the the the the " * 40, "a"), (501, "big city of the a " * 4000, "b")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # The extra columns have names that the operator uses itself.
    made = [(i, t, s, "k", 7) for i, t, s in rows]
    return spark.createDataFrame(made, "doc_id bigint, text string, lang string, phrase string, n int").repartition(5)


def _wanted(rows, most, least, top):
    counts, sizes = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for k in range(1, most + 1):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {
            q[i:j] for q, b in frequent.items() for i in range(len(q)) for j in range(i + 1, len(q) + 1) if j - i < len(q) and f[q[i:j]] <= b
        }
        found = []
        for p, a in frequent.items():
            if p not in inside:
                cuts = [(1000 * a * sizes[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, sizes[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("shard_words, bucket_phrases", [(4_000_000, 4_000_000), (300, 500)])
@pytest.mark.parametrize("most, least, top", [(5, 6, 2000), (3, 2, 40)])
def test_collocations_are_those_of_a_plain_count(spark, docs, rows, monkeypatch, shard_words, bucket_phrases, most, least, top):
    monkeypatch.setattr(collocations, "_BUCKET_PHRASES", bucket_phrases)
    monkeypatch.setattr(collocations, "_SHARD_WORDS", shard_words)
    got = collocations.top_collocations(spark, docs, top, most, least)
    assert sorted(map(tuple, got.collect())) == _wanted(rows, most, least, top)


def test_tables_without_phrases_give_no_rows(spark, docs):
    assert collocations.top_collocations(spark, docs.where("false")).count() == 0
    assert collocations.top_collocations(spark, docs.where("doc_id < 4"), least=10**9).count() == 0


def test_packed_integers_come_back():
    for values in ([], [0], [255, 0, 256], [2**40, 3], list(range(70_000))):
        assert collocations.unpack(collocations.pack(np.array(values, np.int64))).tolist() == values
        assert collocations.stable_order(np.array(values, np.int64)).tolist() == sorted(range(len(values)), key=values.__getitem__)
