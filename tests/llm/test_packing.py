"""Packed sequences against the tokenizer itself; the texts are made up for these tests."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from conftest import data_dir
from tokenizers import Tokenizer

from invlint.llm import packing, textbytes

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _texts() -> list[str | None]:
    rng = random.Random(3)
    odd = ["", " ", "\n\t ", "a", "Don't STOP'll 's", "x,'s .y", "<|endoftext|>", "a<|startoftext|>b <|ENDOFTEXT|>", "é ≠, ö."]
    odd += [" a b　c", "ÉTÉ?! İstanbul ΣΣ", "12,5 a1b2 ١٢", "\U0001f600\U0001f600, \x00\x1f", "word " * 9000]
    letters = [chr(c) for c in [*range(9, 14), *range(32, 127), 0xE9, 0x301, 0x3A3, 0xA0, 0x4E2D, 0x1F600]] + ["the ", "Ing. ", "  "]
    return [None, *odd, *("".join(rng.choices(letters, k=rng.choice([3, 30, 300]))) for _ in range(600))]


def _ids(texts: list[str | None]) -> list[list[int]]:
    return [e.ids for e in Tokenizer.from_file(PATH).encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("most, file", [(4096, "word_bpe_49k.json"), (8, "word_bpe_49k.json"), (1, "word_bpe_49k.json"), (64, "byte_bpe_50k.json")])
def test_pieces_are_the_binary_digits_of_each_document(spark, tmp_path, most, file):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id bigint, text string, ids string, length int")
    packed = packing.pack_documents(docs.repartition(3), path, end_id=2, most=most)
    found = defaultdict(list)
    for r in packing.write_sequences(spark, packed, str(tmp_path / "sequences")).collect():
        found[r.id].append((r.start, np.frombuffer(r.ids, "<u4").tolist(), r.length, r.doc_tokens, r.sequence_id))
    plain = Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    for i, want in enumerate(plain):
        pieces = sorted(found[i])
        assert sum((p[1] for p in pieces), []) == [*want.ids, 2]
        assert [p[0] for p in pieces] == np.cumsum([0, *(p[2] for p in pieces)])[:-1].tolist()
        size = len(want.ids) + 1
        assert [p[2] for p in pieces] == [most] * (size // most) + [1 << b for b in range(20, -1, -1) if size % most >> b & 1]
        assert {p[3] for p in pieces} == {size}
    every = [p[4] for pieces in found.values() for p in pieces]
    assert len(set(every)) == len(every)


def test_tokens_of_real_documents(spark):
    texts = [r.text for r in spark.read.parquet(f"{data_dir('odd')}/documents.parquet").collect()]
    import pyarrow as pa

    encoder = packing.WordTokens(open(PATH, encoding="utf-8").read())
    assert encoder.by_word and encoder.by_part
    got, n = encoder.encode(*textbytes.whole(pa.array(texts)))
    want = _ids(texts)
    assert n.tolist() == [len(i) for i in want]
    assert got.tolist() == sum(want, [])


def test_odd_tables_and_settings(spark):
    docs = spark.createDataFrame([(None, None), (1, "a b"), (1, "a b")], "doc_id bigint, text string")
    assert sorted((r.id or 0, r.length) for r in packing.pack_documents(docs, PATH, 2).collect()) == [(0, 1), (1, 1), (1, 1), (1, 2), (1, 2)]
    assert packing.pack_documents(docs.where("false"), PATH, 2).count() == 0
    with pytest.raises(ValueError):
        packing.pack_documents(docs, PATH, 2, most=1000)
