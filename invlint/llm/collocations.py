"""Phrases whose words occur together more often than apart, from word-level FM-indexes.

Texts are cut into shards, and each shard gets an FM-index over word numbers: its rows are the
places of the shard in the order of the words that follow, and the transform holds the word before
each row. A phrase is an interval of rows. Its parts by the next word are its extensions to the
right; a step back through the transform gives those to the left.

All shards lengthen their phrases by one word at a time. Their counts are summed by phrase, and only
phrases that are frequent in the whole corpus go back to the shards that hold them. A longer phrase is
looked at only if it is a frequent phrase extended to the right and one extended to the left.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from invlint.llm import textbytes as tb
from invlint.sources.store import cut_lineage

_PIECE_ENDS = tb.byte_set(b".,;:!?\n\v\f\r")
_NO_WORD = _PIECE_ENDS | tb.byte_set(b" \t")
#: Words of text in a shard, and phrases whose counts one task sums.
_SHARD_WORDS = 1_250_000
_BUCKET_PHRASES = 1_000_000

_SHARDS = "shard string, names array<string>, sizes array<bigint>, langs binary, words binary, n binary, text binary"
_WORDS = "shard string, bucket bigint, names array<string>, langs binary, words binary, n binary, phrase binary, at binary"
_FOUND = "shard string, bucket bigint, phrase binary, n binary, first binary, rest binary, at binary"


def _schema(ddl: str) -> pa.Schema:
    kinds = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}
    kinds |= {"array<string>": pa.list_(pa.string()), "array<bigint>": pa.list_(pa.int64())}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in ddl.split(", "))])


def pack(values: np.ndarray) -> bytes:
    """Non-negative integers in as few bytes each as the largest needs; the first byte says how many.

    All lowest bytes come first, then all next ones, as the higher ones repeat and so compress well.
    """
    width = max(1, (int(values.max()).bit_length() + 7) // 8) if len(values) else 1
    return bytes([width]) + values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpack(data: bytes | None) -> np.ndarray:
    """The integers that ``pack`` wrote; none for NULL."""
    if not data:
        return np.zeros(0, np.int64)
    wide = np.zeros(((len(data) - 1) // data[0], 8), np.uint8)
    wide[:, : data[0]] = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1).T
    return wide.view("<i8").ravel().astype(np.int64)


def join_words(words: pa.StringArray) -> bytes:
    """Words, which hold no line breaks, each followed by one."""
    data, offsets = tb.whole(words)
    return np.insert(data, offsets[1:], 10).tobytes()


def split_words(data: bytes) -> pa.StringArray:
    """The words that ``join_words`` wrote."""
    letters = np.frombuffer(data, np.uint8)
    ends = np.flatnonzero(letters == 10)
    bounds = np.append(0, ends - np.arange(len(ends))).astype(np.int32)
    return pa.StringArray.from_buffers(len(ends), pa.py_buffer(bounds), pa.py_buffer(letters[letters != 10]))


def stable_order(values: np.ndarray) -> np.ndarray:
    """The order that sorts non-negative integers, ties by position, digit by digit of 16 bits."""
    order = np.argsort((values & 0xFFFF).astype(np.uint16), kind="stable")
    for shift in range(16, int(values.max(initial=0)).bit_length(), 16):
        digit = (values >> shift & 0xFFFF).astype(np.uint16)
        order = order[np.argsort(digit[order], kind="stable")]
    return order


def transform(text: np.ndarray, depth: int) -> np.ndarray:
    """The word before each place of ``text``, places in the order of the ``depth`` words from there.

    ``text`` ends with 0, which stands for the end of a piece, and is read as a ring.
    """
    order = np.arange(len(text))
    for ahead in reversed(range(depth)):
        order = order[stable_order(np.roll(text, -ahead)[order])]
    return text[order - 1]


def extend(before: np.ndarray, phrase: np.ndarray, at: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
    """Phrases of one word more: (first phrase in them, last phrase in them, first row, rows).

    ``before`` is the transform. The known phrases are numbered from 0 and are intervals of ``n``
    rows from row ``at``. As the rows of the transform that hold one word are, in order, the rows
    that begin with it, sorting it tells for each row which row begins one word later.
    """
    known = np.full(len(before), -1, dtype=np.int64)
    known[np.repeat(at - np.cumsum(n) + n, n) + np.arange(n.sum())] = np.repeat(phrase, n)
    later = known[stable_order(before)]
    both = (known >= 0) & (later >= 0)
    new = both.copy()
    new[1:] &= ~both[:-1] | (known[1:] != known[:-1]) | (later[1:] != later[:-1])
    rows = np.flatnonzero(new)
    counts = np.diff(np.append(np.cumsum(both)[rows] - 1, both.sum()))
    return known[rows], later[rows], rows, counts


def _cut_shards(shard_words: int):
    """Makes shards of (lang, text) rows: the text as word numbers, and the distinct words with their counts."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: list[pa.Array] = []
        langs: list[np.ndarray] = []
        ends: list[np.ndarray] = []
        names: dict[str, int] = {}

        def close() -> pa.RecordBatch:
            coded = pa.concat_arrays(words).dictionary_encode()
            lang, size = np.concatenate(langs), len(coded.dictionary)
            used, text, n = np.unique(lang * size + coded.indices.to_numpy(), return_inverse=True, return_counts=True)
            piece_ends = np.concatenate(ends)
            out = np.zeros(len(text) + int(piece_ends.sum()), np.int64)
            out[np.arange(len(text)) + np.cumsum(piece_ends) - piece_ends] = text + 1
            row = {
                "shard": uuid.uuid4().hex,
                "names": list(names),
                "sizes": np.bincount(lang, minlength=len(names)).tolist(),
                "langs": pack(used // size),
                "words": join_words(coded.dictionary.take(pa.array(used % size))),
                "n": pack(n),
                "text": pack(out),
            }
            for part in (words, langs, ends):
                part.clear()
            return pa.RecordBatch.from_pylist([row], _schema(_SHARDS))

        for batch in batches:
            of = np.array([names.setdefault(name, len(names)) for name in batch.column(0).to_pylist()], np.int64)
            for first, _, data, offsets in tb.slices(batch.column(1)):
                inside = ~_NO_WORD[data]
                starts, stops, row = tb.spans(inside, offsets)
                if not len(starts):
                    continue
                bounds = np.append(0, np.cumsum(stops - starts)).astype(np.int32)
                letters = tb.LOWER[data[inside]]
                words.append(pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(letters)))
                piece = np.cumsum(_PIECE_ENDS[data])[starts]
                last = np.ones(len(starts), np.int64)
                last[:-1] = (piece[1:] != piece[:-1]) | (row[1:] != row[:-1])
                ends.append(last)
                langs.append(of[first + row])
                if sum(map(len, words)) >= shard_words:
                    yield close()
        if words:
            yield close()

    return cut


def _runs(bucket: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(bucket, the places that hold it, in order) for each bucket that occurs."""
    order = stable_order(bucket)
    bounds = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1))
    for low, high in zip(bounds[:-1], bounds[1:]):
        yield int(bucket[order[low]]), order[low:high]


def _deal_words(buckets: int):
    """Deals the distinct words of shards into buckets, equal words of all shards into the same one."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            words, langs, n = split_words(row["words"]), unpack(row["langs"]), unpack(row["n"])
            data, offsets = tb.whole(words)
            hashed = tb.hash_spans(data, offsets[:-1], offsets[1:])
            for bucket, some in _runs((hashed % np.uint64(buckets)).astype(np.int64)):
                packed = {"langs": pack(langs[some]), "words": join_words(words.take(pa.array(some))), "n": pack(n[some]), "at": pack(some)}
                dealt = {"shard": row["shard"], "bucket": bucket, "names": row["names"], **packed}
                yield pa.RecordBatch.from_pylist([dealt], _schema(_WORDS))

    return deal


def _told(shards: list[str], sizes: list[int], phrase: np.ndarray, n: np.ndarray, at: np.ndarray) -> Iterator[dict]:
    """For each shard what it said of phrases that have a number, with those numbers."""
    bounds = np.append(0, np.cumsum(sizes))
    for shard, low, high in zip(shards, bounds[:-1], bounds[1:]):
        some = low + np.flatnonzero(phrase[low:high] >= 0)
        if len(some):
            yield {"shard": shard, "phrase": pack(phrase[some]), "n": pack(n[some]), "at": pack(at[some])}


def _sum_words(least: int, buckets: int):
    """Sums a bucket's words over all shards, numbers the frequent ones and tells the shards."""

    def add(rows: pa.Table) -> pa.Table:
        n, at = ([unpack(x) for x in rows[c].to_pylist()] for c in ("n", "at"))
        sizes = list(map(len, n))
        n, at = np.concatenate(n), np.concatenate(at)
        names: dict[str, int] = {}
        langs = []
        for of, lang in zip(rows["names"].to_pylist(), rows["langs"].to_pylist()):
            langs.append(np.array([names.setdefault(name, len(names)) for name in of])[unpack(lang)])
        coded = pa.concat_arrays([split_words(x) for x in rows["words"].to_pylist()]).dictionary_encode()
        size = len(coded.dictionary)
        used, word = np.unique(np.concatenate(langs) * size + coded.indices.to_numpy(), return_inverse=True)
        total = np.zeros(len(used), np.int64)
        np.add.at(total, word, n)
        kept = total >= least
        number = (np.cumsum(kept) - 1) * buckets + rows["bucket"][0].as_py()
        words = join_words(coded.dictionary.take(pa.array(used[kept] % size)))
        whole = {"names": list(names), "langs": pack(used[kept] // size), "words": words, "n": pack(total[kept]), "phrase": pack(number[kept])}
        told = _told(rows["shard"].to_pylist(), sizes, np.where(kept, number, -1)[word], n, at)
        return pa.Table.from_pylist([whole, *told] if kept.any() else [], _schema(_WORDS))

    return add


def _frequent_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        lang = pa.array(row["names"]).take(pa.array(unpack(row["langs"])))
        columns = [pa.array(unpack(row["phrase"])), lang, split_words(row["words"]), pa.array(unpack(row["n"]))]
        yield pa.RecordBatch.from_arrays(columns, ["id", "lang", "word", "n"])


def _found(shard: str, first: np.ndarray, rest: np.ndarray, at: np.ndarray, n: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """A shard's phrases dealt into buckets, equal phrases of all shards into the same one."""
    mixed = tb.mix(tb.mix(first.astype(np.uint64)) + rest.astype(np.uint64))
    for bucket, some in _runs((mixed % np.uint64(buckets)).astype(np.int64)):
        packed = {"n": pack(n[some]), "first": pack(first[some]), "rest": pack(rest[some]), "at": pack(at[some])}
        yield pa.RecordBatch.from_pylist([{"shard": shard, "bucket": bucket, **packed}], _schema(_FOUND))


def _index_shard(depth: int, buckets: int):
    """Builds a shard's index over its frequent words; returns it and the shard's pairs of words."""

    def build(texts: pa.Table, known: pa.Table) -> pa.Table:
        if not texts.num_rows or not known.num_rows:
            return _schema(_FOUND).empty_table()
        text = unpack(texts["text"][0].as_py())
        place, phrase = (np.concatenate([unpack(x) for x in known[c].to_pylist()]) for c in ("at", "phrase"))
        frequent = np.sort(place) + 1
        number = np.zeros(int(text.max()) + 1, np.int64)
        number[frequent] = np.arange(len(frequent)) + 1
        text = np.append(number[text], 0)
        text = text[(text > 0) | (np.roll(text, 1) > 0)]
        before = transform(text, depth)
        n = np.bincount(text, minlength=len(frequent) + 1)
        shard = texts["shard"][0].as_py()
        index = {"shard": shard, "phrase": pack(before)}
        batches = _found(shard, *extend(before, phrase[np.argsort(place)], np.cumsum(n)[:-1], n[1:]), buckets)
        return pa.Table.from_batches([pa.RecordBatch.from_pylist([index], _schema(_FOUND)), *batches])

    return build


def _extend_shard(buckets: int):
    """Lengthens a shard's frequent phrases by one word."""

    def lengthen(index: pa.Table, known: pa.Table) -> pa.Table:
        if not index.num_rows or not known.num_rows:
            return _schema(_FOUND).empty_table()
        phrase, at, n = (np.concatenate([unpack(x) for x in known[c].to_pylist()]) for c in ("phrase", "at", "n"))
        batches = _found(index["shard"][0].as_py(), *extend(unpack(index["phrase"][0].as_py()), phrase, at, n), buckets)
        return pa.Table.from_batches(batches, _schema(_FOUND))

    return lengthen


def _sum_bucket(least: int, buckets: int):
    """Sums a bucket's phrases over all shards, numbers the frequent ones and tells the shards."""

    def add(rows: pa.Table) -> pa.Table:
        first, rest, at, n = ([unpack(x) for x in rows[c].to_pylist()] for c in ("first", "rest", "at", "n"))
        sizes = list(map(len, n))
        first, rest, at, n = (np.concatenate(x) for x in (first, rest, at, n))
        order = stable_order(rest)
        order = order[stable_order(first[order])]
        new = np.append(True, (np.diff(first[order]) != 0) | (np.diff(rest[order]) != 0))
        total = np.add.reduceat(n[order], np.flatnonzero(new))
        kept = total >= least
        number = (np.cumsum(kept) - 1) * buckets + rows["bucket"][0].as_py()
        phrase = np.empty(len(order), np.int64)
        phrase[order] = np.where(kept, number, -1)[np.cumsum(new) - 1]
        one = order[new][kept]
        whole = {"phrase": pack(number[kept]), "n": pack(total[kept]), "first": pack(first[one]), "rest": pack(rest[one])}
        told = _told(rows["shard"].to_pylist(), sizes, phrase, n, at)
        return pa.Table.from_pylist([whole, *told] if kept.any() else [], _schema(_FOUND))

    return add


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            yield pa.RecordBatch.from_arrays([pa.array(unpack(x)) for x in row.values()], list(row))


def frequent_phrases(
    spark: SparkSession,
    docs: DataFrame,
    most_words: int = 5,
    least: int = 100,
    text_col: str = "text",
    lang_col: str = "lang",
) -> tuple[DataFrame, DataFrame]:
    """(phrases of 2 to ``most_words`` words found ``least`` times or more, number of words per lang).

    Texts are split into pieces at line breaks and ``.,;:!?``, and these into words at blanks and tabs;
    A-Z count as a-z. Phrases lie within a piece; overlapping occurrences all count. NULL texts read as
    '', a NULL language as 'und'. Columns: lang, phrase, ``heads`` (how often its first 1, 2, ... words
    occur, the whole phrase last), ``tails`` (the same for its last words) and ``inside``: whether some
    longer frequent phrase holds it and occurs as often. The second result has lang and words.
    """
    texts = docs.select(F.coalesce(docs[lang_col].cast("string"), F.lit("und")).alias("lang"), docs[text_col].alias("text"))
    shards = cut_lineage(spark, texts.mapInArrow(_cut_shards(_SHARD_WORDS), _SHARDS))
    sizes = shards.select(F.explode(F.arrays_zip("names", "sizes")).alias("of")).groupBy(F.col("of.names").alias("lang"))
    sizes = cut_lineage(spark, sizes.agg(F.sum("of.sizes").alias("words")))
    buckets = (sizes.agg(F.sum("words")).first()[0] or 0) // _BUCKET_PHRASES + 1

    dealt = shards.select("shard", "names", "langs", "words", "n").mapInArrow(_deal_words(buckets), _WORDS)
    known = cut_lineage(spark, dealt.groupBy("bucket").applyInArrow(_sum_words(least, buckets), _WORDS))
    words = known.where("shard is null").select("names", "langs", "words", "n", "phrase")
    words = cut_lineage(spark, words.mapInArrow(_frequent_words, "id bigint, lang string, word string, n bigint"))
    bodies, known = shards.select("shard", "text"), known.where("shard is not null").select("shard", "phrase", "at")
    step = bodies.groupBy("shard").cogroup(known.groupBy("shard")).applyInArrow(_index_shard(most_words, buckets), _FOUND)
    step = cut_lineage(spark, step)
    index = step.where("bucket is null").select("shard", "phrase")

    counts = F.array("n")
    level = words.select("id", "lang", F.col("word").alias("phrase"), F.col("word").alias("last"), "n", counts.alias("heads"), counts.alias("tails"))
    done = []
    for length in range(2, most_words + 1):
        summed = step.where("bucket is not null").groupBy("bucket").applyInArrow(_sum_bucket(least, buckets), _FOUND)
        summed = cut_lineage(spark, summed)
        table = summed.where("shard is null").select(F.col("phrase").alias("id"), "n", "first", "rest")
        table = table.mapInArrow(_unpacked, "id bigint, n bigint, first bigint, rest bigint")
        head = level.select(F.col("id").alias("first"), "lang", "phrase", "heads", F.col("n").alias("n_first"))
        tail = level.select(F.col("id").alias("rest"), "last", "tails", F.col("n").alias("n_rest"))
        longer = cut_lineage(
            spark,
            table.join(head, "first").join(tail, "rest").select(
                "id", "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "last", "n",
                F.concat("heads", counts).alias("heads"), F.concat("tails", counts).alias("tails"),
                F.when(F.col("n") == F.col("n_first"), F.col("first")).alias("same_first"),
                F.when(F.col("n") == F.col("n_rest"), F.col("rest")).alias("same_rest"),
            ),
        )
        if length > 2:
            done.append(_with_inside(level, longer))
        level = longer
        if length < most_words:
            known = summed.where("shard is not null").select("shard", "phrase", "n", "at")
            step = index.groupBy("shard").cogroup(known.groupBy("shard")).applyInArrow(_extend_shard(buckets), _FOUND)
            step = cut_lineage(spark, step)
    found = _with_inside(level, level.where("false")) if most_words > 1 else level.where("false")
    for part in done:
        found = found.unionByName(part)
    return found, sizes


def _with_inside(level: DataFrame, longer: DataFrame) -> DataFrame:
    """The phrases of one length, marked where one of the next length occurs as often as they do."""
    held = longer.select(F.explode(F.array("same_first", "same_rest")).alias("id")).where("id is not null").distinct()
    marked = level.join(held.withColumn("inside", F.lit(True)), "id", "left")
    return marked.select("lang", "phrase", "heads", "tails", F.coalesce("inside", F.lit(False)).alias("inside"))


def top_collocations(
    spark: SparkSession,
    docs: DataFrame,
    top: int = 2000,
    most_words: int = 5,
    least: int = 100,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of each language whose parts occur together most often for their counts.

    Cutting a phrase that occurs a times into parts that occur l and r times, among n words of its
    language, scores floor(1000 * a * n / (l * r)); the lowest score counts, ties to the shortest first
    part. Phrases inside a longer one that occurs as often are left out. Best first, then the more
    frequent, then by text. Returns lang, rank, phrase, a, l, r, n, score. Texts without words, and an
    empty table, give no rows.
    """
    found, sizes = frequent_phrases(spark, docs, most_words, least, text_col, lang_col)

    def whole(c: Column) -> Column:
        return c.cast("decimal(19,0)")

    scored = found.where("not inside").join(sizes.withColumnRenamed("words", "n"), "lang").withColumn("a", F.element_at("heads", -1))
    cuts = F.transform(
        F.sequence(F.lit(1), F.size("heads") - 1),
        lambda k: F.struct(F.element_at("heads", k).alias("l"), F.element_at("tails", F.size("heads") - k).alias("r"), k.alias("k")),
    )
    scored = scored.withColumn("cuts", cuts)
    over = whole(F.col("a")) * F.lit(1000).cast("decimal(4,0)") * F.col("n").cast("decimal(15,0)")
    scored = scored.withColumn("over", over).withColumn(
        "best", F.array_min(F.expr("transform(cuts, c -> struct(over div (cast(c.l as decimal(19,0)) * cast(c.r as decimal(19,0))) as score, c.k, c.l, c.r))"))
    )
    rows = scored.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # A language's best are among the best of its parts, so no task sorts a whole language.
    part = F.pmod(F.xxhash64("phrase"), F.lit(int(spark.conf.get("spark.sql.shuffle.partitions"))))
    near = rows.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
    ranked = near.where(F.col("rank") <= top).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return ranked.where(F.col("rank") <= top).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
