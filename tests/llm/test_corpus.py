"""Corpus operators against brute-force answers on small tables made up for these tests."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from invlint.llm import decontamination, jaccard, main_text, mixing, quality, repeats, repetition, sharding, token_counts, token_files

WORDS = [f"Wo{i}rd" for i in range(400)] + ["é", "ß9", "x,"]


def _text(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Ids with texts: near and exact copies, repeated lines, nulls, empty and repeated rows."""
    rng = random.Random(5)
    out = [(None, None, "a"), (None, "a b", None), (1, "", "a"), (1, "", "a"), (2, " \n\t", "b"), (3, "one", "b"), (4, "One", None)]
    for k in range(40):
        base = _text(rng, rng.choice([3, 12, 40, 200])).split(" ")
        out.append((10 * k + 10, " ".join(base), "a" if k % 3 else "b"))
        for j in range(rng.randrange(4)):
            copy = list(base)
            if j:
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            out.append((10 * k + 11 + j, " ".join(copy) + ("\nsame line of some words here" * j), "a"))
    out.append((999, _text(rng, 30_000), "a"))
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    # The extra columns have names that the operators use themselves.
    made = [(i, t, s, "k", 7) for i, t, s in rows]
    return spark.createDataFrame(made, "doc_id bigint, text string, source string, key string, size int").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def _shingles(text: str | None, n: int) -> frozenset:
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    if 0 < len(words) < n:
        return frozenset([tuple(words)])
    return frozenset(tuple(words[i : i + n]) for i in range(len(words) - n + 1))


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_similar_groups_are_those_of_all_pairs(spark, docs, rows, n, percent):
    sets = {_shingles(t, n) for _, t, _ in rows} - {frozenset()}
    group = {s: s for s in sets}

    def root(s):
        while group[s] != s:
            s = group[s]
        return s

    for a in sets:
        for b in sets:
            if 100 * len(a & b) >= percent * len(a | b):
                group[root(a)] = root(b)
    want, got = defaultdict(list), defaultdict(list)
    for i, t, _ in rows:
        want[root(s) if (s := _shingles(t, n)) else None].append((str(i), len(s)))
    for r in jaccard.similar_groups(spark, docs, n, percent).collect():
        got[r.group].append((str(r.id), r.size))
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, want.values()))


def test_one_document_of_each_group_stays(spark, docs, rows, empty):
    kept = jaccard.keep_one(spark, docs)
    assert kept.columns == docs.columns
    assert kept.where("doc_id = 999").count() == 1
    assert kept.where("text in ('one', 'One')").count() == 1
    assert kept.where("text is null or trim(text) = ''").count() >= 3  # in no group
    assert jaccard.keep_one(spark, empty).count() == 0


@pytest.mark.parametrize("length", [12, 100])
def test_repeated_strings_are_cut(spark, docs, rows, length, monkeypatch):
    monkeypatch.setattr(repeats, "_BLOCK_BYTES", 5000)
    got = {r.id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in repeats.cut_repeats(spark, docs.where("doc_id > 2"), length).collect()}
    seen, want = set(), {}
    for i, t, _ in sorted((r for r in rows if (r[0] or 0) > 2), key=lambda r: r[0]):
        data = t.encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            if (window := data[at : at + length]) in seen:
                gone[at : at + length] = b"\1" * length
            seen.add(window)
        want[i] = (len(data), sum(gone), bytes(b for b, g in zip(data, gone) if not g))
    assert got == want


def test_repeats_of_odd_rows(spark, docs, rows, empty):
    assert repeats.cut_repeats(spark, docs).count() == len(rows)
    assert repeats.cut_repeats(spark, empty).count() == 0


def test_benchmark_passages(spark, docs, rows):
    long = next(t for i, t, _ in rows if i == 999).split(" ")
    items = [("i1", " ".join(long[50:65]).upper()), ("i2", "One"), ("i3", None), ("i4", ""), (None, "zz zz")]
    tests = spark.createDataFrame(items, "item_id string, text string")
    found = {r.doc_id: r.hits for r in decontamination.find_items(docs, tests).where("doc_id in (3, 999)").collect()}
    assert found[3]["items"] == ["i2"] and found[3]["n_hit"] == 1
    assert found[999]["items"] == ["i1"] and found[999]["n_hit"] >= 15
    clean = decontamination.remove_items(docs, tests)
    assert clean.columns == docs.columns and clean.where("doc_id in (3, 4)").count() == 0
    assert decontamination.find_items(clean, tests).where("hits.n_hit > 0").count() == 0


def _hits(text: str | None, items: list[tuple], window: int) -> tuple[set, set]:
    """Places of words inside hits and names of the items hit, by comparing every stretch of words."""
    found, places, names = re.findall(r"[^\W_]+", (text or "").lower()), set(), set()
    for name, item in items:
        wanted = re.findall(r"[^\W_]+", (item or "").lower())
        size = min(window, len(wanted))
        stretches = {tuple(wanted[k : k + size]) for k in range(len(wanted) - size + 1)} if size else set()
        for at in range(len(found) - size + 1):
            if tuple(found[at : at + size]) in stretches:
                places.update(range(at, at + size))
                names.add(name)
    return places, names


@pytest.mark.parametrize("block_words", [30, 100_000])
def test_hits_are_those_of_every_stretch_whatever_the_blocks(spark, empty, block_words):
    rng = random.Random(8)
    some = lambda n: " ".join(rng.choice("abcd") for _ in range(n))
    items = [("x", some(14)), ("y", some(6)), ("", some(5)), (None, some(5)), (None, some(5)), ("x", some(3) + " e"), ("z", None)]
    texts = [(k, some(rng.randrange(60)), "hers") for k in range(80)] + [(80, None, None), (81, "", None)]
    docs = spark.createDataFrame(texts, "doc_id int, text string, _hits string")
    tests = spark.createDataFrame(items, "item_id string, text string")
    got = {r.doc_id: r.hits for r in decontamination.find_items(docs, tests, window=5, block_words=block_words).collect()}
    for doc, text, _ in texts:
        places, names = _hits(text, items, 5)
        assert got[doc]["n_hit"] == len(places) and set(got[doc]["items"]) == names
        assert {p for s in got[doc]["spans"] for p in range(s["first"], s["end"])} == places
    clean = {r.doc_id: r.text for r in decontamination.remove_items(docs, tests, window=5, block_words=block_words).collect()}
    for doc, text, _ in texts:
        left, removed, total = (text or "").split(), 0, len((text or "").split())
        while (places := _hits(" ".join(left), items, 5)[0]) and removed <= total / 2:
            removed += len(places)
            left = [word for at, word in enumerate(left) if at not in places]
        assert (doc in clean) == (removed <= total / 2)
        assert doc not in clean or (clean[doc] or "").split() == left
    assert decontamination.remove_items(empty, tests).count() == 0
    assert decontamination.remove_items(docs, tests.where("false")).count() == len(texts)


def test_mix_comes_near_its_targets(spark, docs, rows, empty):
    mixed = mixing.mix_sources(spark, docs).collect()
    assert len(mixed) == len(rows)
    total = sum(r.size for r in mixed)
    targets = {r.source: (r.target, r.source_size) for r in mixed}
    assert sum(t for t, _ in targets.values()) == pytest.approx(total)
    assert all(t <= 3 * s for t, s in targets.values()) and max(r.copies for r in mixed) <= 3
    wordless = spark.createDataFrame([(1, "", "a"), (2, None, "a"), (3, "x y", "b")], "doc_id bigint, text string, source string")
    assert {(r.id, r.target, r.copies * r.size) for r in mixing.mix_sources(spark, wordless).collect()} == {(1, 0, 0), (2, 0, 0), (3, 2, 2)}
    assert mixing.take_mix(spark, wordless).where("doc_id = 3").count() == 1
    assert mixing.mix_sources(spark, empty).count() == 0
    taken = mixing.take_mix(spark, docs)
    assert taken.columns == docs.columns and taken.count() == sum(r.copies for r in mixed)


def test_repetition_rules(spark, empty):
    line = "a b c d e f g"
    texts = [(1, None), (2, ""), (3, f"{line}\n{line}"), (4, _text(random.Random(1), 60)), (5, "# $ | x")]
    df = spark.createDataFrame(texts, "doc_id int, text string")
    got = {r.doc_id: r.c for r in df.select("doc_id", repetition.repetition(df.text).alias("c")).collect()}
    assert got[1]["n_words"] == got[2]["n_words"] == 0
    assert (got[3]["n_dup_lines"], got[3]["n_repeat_words"], got[3]["word_chars"]) == (1, 14, 14)
    assert got[5]["n_symbols"] == 3
    assert [r.doc_id for r in repetition.keep_varied(df).collect()] == [4]
    assert repetition.keep_varied(empty).count() == 0


def test_measuring_many_texts_takes_little_memory():
    texts = pa.array([_text(random.Random(k), 300) for k in range(2000)])
    repetition.measure(texts[:10], (5, 7, 10))  # fills what is kept for all later calls
    tracemalloc.start()
    repetition.measure(texts, (5, 7, 10))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20 * 2**20


def test_shards_take_rows_only_into_a_new_one(spark, docs, rows, empty):
    dealt = sharding.deal_documents(docs, [1.0] * 4, grown=1.0).collect()
    assert len(dealt) == len(rows)
    assert all(r.grown_shard in (r.shard, 4) for r in dealt)
    for shard in range(4):
        slots = sorted(r.slot for r in dealt if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.deal_documents(empty, [1.0, 2.0]).count() == 0


def test_written_shards_hold_the_documents_unchanged(spark, docs, tmp_path):
    path = str(tmp_path / "shards")
    sharding.write_shards(docs, path, [1.0, 2.0])
    stored = spark.read.parquet(path)
    assert stored.drop("shard").exceptAll(docs).isEmpty() and docs.exceptAll(stored.drop("shard")).isEmpty()
    with pytest.raises(ValueError):
        sharding.write_shards(stored, path + "2", [1.0])


def test_one_document_stays_whatever_the_other_columns(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(1, text, 5, 6, 7), (2, text, 5, 6, 7), (2, text, 5, 6, 7)], "doc_id int, text string, _id int, id int, place int")
    assert [r.doc_id for r in jaccard.keep_one(spark, docs).collect()] == [1]


def test_token_files_hold_what_the_tokenizer_gives(spark, docs, rows, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    odd = ["a  b", " x ", "a\t b", "tab\tin a\tword", "<|endoftext|> a", "\n a \n", "it's  '"]
    more = spark.createDataFrame([(2000 + k, t) for k, t in enumerate(odd)], "doc_id bigint, text string")
    files = token_files.write_tokens(spark, docs.select("doc_id", "text").union(more), str(tmp_path / "out"), path, file_bytes=50_000)
    read = token_files.read_tokens(files, shuffle_seed=3).collect()
    tokenizer = Tokenizer.from_file(path)
    texts = [(i, t) for i, t, _ in rows] + [(2000 + k, t) for k, t in enumerate(odd)]
    want = [(str(i), tokenizer.encode(t or "", add_special_tokens=False).ids + [0]) for i, t in texts]
    assert sorted((str(r.id), np.frombuffer(r.ids, "<u4").tolist()) for r in read) == sorted(want)
    assert files.count() > 1


def test_an_encoder_forgets_words_beyond_its_memory(rows):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        model = file.read()
    texts = [text for _, text, _ in rows]
    small, large = token_files.WordEncoder(model, remembered=50), token_files.WordEncoder(model)
    for text in texts:
        assert small.encode([text]) == large.encode([text])
    small.encode(["a b"])
    assert len(small.known) <= 51 < len(large.known)


def test_damaged_records_are_noticed():
    record = bytearray(token_files.frame(b"content"))
    assert token_files.unframe(memoryview(record), 0) == (b"content", len(record))
    for at in (0, 14):
        broken = bytearray(record)
        broken[at] ^= 1
        with pytest.raises(ValueError):
            token_files.unframe(memoryview(broken), 0)


def test_token_counts_match_the_library(rows):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        counter = token_counts.TokenCounter(file.read())
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [t or "" for _, t, _ in rows] + ["  a  b ", "▁x", "日本語 text", "<s> </s>", "\n\na"]
    assert counter.count(texts).tolist() == [len(ids) for ids in library.encode(texts, num_threads=1)]


def test_quality_votes():
    rng = random.Random(2)
    good = [_text(rng, 50) for _ in range(60)]
    bad = [re.sub(" ", "%%% ", _text(rng, 50)) for _ in range(60)]
    model = quality.fit_neighbours(good[:40] + bad[:40], [1] * 40 + [0] * 40)
    import pyarrow as pa

    scores = model.score(pa.array([*good[40:], *bad[40:], None, ""], pa.string()))
    assert (scores[:20] > 0.7).all() and (scores[20:40] < 0.3).all() and ((scores >= 0) & (scores <= 1)).all()


def test_scores_of_empty_texts_do_not_hang_on_the_order_of_labels():
    import pyarrow as pa

    rng = random.Random(4)
    labelled = [(_text(rng, 40), 1) for _ in range(40)] + [(t, 0) for t in ("", None, "a", "x y", "b", "one two") * 4]
    odd = pa.array(["", None, " ", "a", "ab"], pa.string())
    found = []
    for _ in range(3):
        rng.shuffle(labelled)
        found.append(quality.fit_neighbours(*map(list, zip(*labelled))).score(odd).tolist())
    assert found[0] == found[1] == found[2] and max(found[0]) < 0.3 and found[0][0] == found[0][1]
    assert quality.fit_neighbours([], []).score(odd).tolist() == [0.5] * 5


def test_main_text():
    page = (
        "<html><head><title>t</title></head><nav><a href='/'>Home</a></nav><article><h1>A &amp; B</h1><p>one\n two"
        "<aside>read this too</aside><p>th<b>ree</b></article><div class='comments'>many words of readers come here</div>"
    )
    scores = main_text.tag_scores([page] * 3)
    assert main_text.main_text(page, scores) == "A & B one two three"
    assert [main_text.main_text(p, scores) for p in (None, "", "<nav>x</nav>", "plain")] == ["", "", "", "plain"]


def test_text_after_a_marked_link_is_kept():
    scores = main_text.tag_scores(["<nav><a>x</a></nav><article><h2>y</h2><p>z</p></article>"])
    page = (
        "<article><h2>One <a class='share'>-</a> two</h2><p>three <span class='comments'>- <span>-</span> -</span> four</p>"
        "<ul><li>five <a class='share'>-</a> six<li>seven</ul></article>"
    )
    assert main_text.main_text(page, scores).replace("- ", "") == "One two three four five six seven"


def test_cue_words_do_not_exclude_whole_texts():
    labelled = "<nav><a>x</a></nav><div class='ad'>buy this now</div><article><h2>y</h2><p>z</p></article>"
    scores = main_text.tag_scores([labelled] * 9)
    words = "these are the words of a page that has no article element"
    for page in (
        f"<html class='no-ads'><body class='has-sidebar'><div><p>{words}</p></div></body></html>",
        f"<body id='search'><p>{words}</p><div class='ad'>buy it</div></body>",
        f"<body><a href='#t'>Skip</a><div class='widget'><p>{words}</p></div><nav>a b c</nav></body>",
        f"<article><p>these are</p><div class='ad'>buy it</div><section id='related-work'>{words[10:]}</section></article>",
        f"<article><h2 id='search-and-rescue'>these</h2><section id='no-ad'>{words[6:]}</section></article>",
    ):
        assert main_text.main_text(page, scores).removeprefix("Skip ") == words
    comments = "<div class='comments'>" + "<div><p><a>Me</a></p><p>I like it</p></div>" * 5 + "</div>"
    assert main_text.main_text(f"<div><p>{words}</p></div>{comments}", scores) == words


def test_articles_are_rid_of_what_is_not_theirs():
    """The comments, notices and adverts are made up for the test."""
    labelled = "<nav><a>x</a></nav><article><h2>y</h2><p>z</p></article><footer>w</footer>"
    scores = main_text.tag_scores([labelled] * 9)
    inside = "<div class='{}'><p>so many words that are no part of the article at all</p></div>"
    for name in ("comments", "cookie-notice", "ad", "ad-300"):
        page = f"<article><p>one two</p>{inside.format(name)}<p>three</p></article>"
        assert main_text.main_text(page, scores) == "one two three"
    between = "<div>" + "word " * 18 + "</div>"
    first, second = "a " * 30, "b " * 30
    page = f"<article><p>{first}</p></article>{between}<article><p>{second}</p></article>"
    assert main_text.main_text(page, scores) == (first + second).strip()
    card = f"<article>see also</article><div><p>{first}</p></div>"
    assert main_text.main_text(card, scores).endswith(first.strip())


def test_open_heads_and_empty_drawings():
    scores = main_text.tag_scores(["<nav><a>x</a></nav><article><h2>y</h2><p>z</p></article>"])
    head = "<html><head><meta charset=utf-8><title>no</title><style>p{}</style><script>no()</script><link href=x>"
    for page in (
        f"{head}<body><p>one two three",
        f"{head}<p>one two three",
        "<head><script src='x'/><title>no</head><body>one two three<script>no()</script>",
        f"{head}</head><body><p>one <svg class='share' width='1'/>two <svg><text>no</text></svg>three</p>",
        "<article>one <svg/>two <svg-icon name='x'></svg-icon>three</article>",
    ):
        assert main_text.main_text(page, scores) == "one two three"
