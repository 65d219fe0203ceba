"""Corpus jobs as functions of (spark, root): each reads whole tables of ``<root>/<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from invlint.llm import collocations, decontamination, jaccard, main_text, mixing, packing, quality, repeats, repetition
from invlint.llm import sharding, token_counts, token_files
from invlint.sources.store import cut_lineage, scratch_path


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the 5:2:1 mix of all sources takes from each document."""
    mixed = mixing.mix_sources(spark, table(spark, root, "documents"))
    return mixed.select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document among 24 equal shards, and its shard among 25."""
    dealt = sharding.deal_documents(table(spark, root, "documents"), [1.0] * 24, grown=1.0)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long"), "grown_shard"
    )


def repetition_rules(spark: SparkSession, root: str) -> DataFrame:
    """Repetition counts of every document and whether the quality rules keep it."""
    limits = repetition.Limits()
    counts = F.col("counts")
    failed, kept = repetition.verdict(counts, limits)
    docs = table(spark, root, "documents").select("doc_id", "text")
    measured = docs.select("doc_id", repetition.repetition(F.col("text"), tuple(n for n, _ in limits.ngrams)).alias("counts"))
    return measured.select("doc_id", "counts.*", failed.alias("base_failed"), kept.alias("kept"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document lie in ten-word passages of benchmark items, and of which."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    found = decontamination.find_items(docs, table(spark, root, "benchmark")).drop("text")
    items = F.col("hits.items")
    return found.select(
        "doc_id",
        "hits.n_words",
        "hits.n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.col("hits.n_hit") > 0).alias("contaminated"),
    )


def token_limits(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document and whether it exceeds a context of 4,096 tokens."""
    text = F.coalesce("text", F.lit(""))
    tokens = token_counts.count_tokens(F.col("text"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    counted = table(spark, root, "documents").select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), tokens.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)


def written_tokens(
    spark: SparkSession, docs: DataFrame, folder: str, tokenizer_path: str, remembered: int = token_files.REMEMBERED
) -> DataFrame:
    """Write ``docs`` as token record files, read them back, and say where each document lies.

    Returns (path, doc_id, start, n_tokens, ids_crc32), ``start`` counting tokens over all files.
    """
    files = token_files.write_tokens(spark, docs, folder, tokenizer_path, remembered=remembered)
    read = token_files.read_tokens(files).select(
        "path", "id", "nth", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
    earlier = Window.partitionBy("path").orderBy("nth").rowsBetween(Window.unboundedPreceding, -1)
    placed = read.withColumn("before", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
    start = (F.col("start") + F.col("before")).alias("start")
    return placed.join(files.select("path", "start"), "path").select(
        "path", F.col("id").alias("doc_id"), start, "n_tokens", "ids_crc32"
    )


def token_records(spark: SparkSession, root: str) -> DataFrame:
    """Where each document lies in token record files of all documents, as read back from them."""
    folder = scratch_path(spark).rpartition("/")[0]
    model = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return written_tokens(spark, table(spark, root, "documents"), folder, model).drop("path")


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The group of every document under a similarity of 0.9 on three-word shingles."""
    found = cut_lineage(spark, jaccard.similar_groups(spark, table(spark, root, "documents"), n=3, percent=90))
    names = cut_lineage(spark, found.where("group is not null").groupBy("group").agg(F.min("id").alias("component_id")))
    return found.join(names, "group", "left").select(
        F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learnt from four fifths of the labels."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    held_out = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(5)) == 0
    sample = quality.labelled_sample(docs, labels.where(~held_out)).collect()
    model = quality.fit_neighbours([row.text for row in sample], [row.good for row in sample])
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page; tags are scored on 2,000 pages that label their article."""
    pages = table(spark, root, "pages")
    # The ids are chosen first, so that only the chosen pages travel.
    chosen = pages.where(F.col("html").contains("<article")).select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(2000)
    labelled = pages.join(F.broadcast(chosen.distinct()), "page_id").select("html")
    scores = main_text.tag_scores(row.html for row in labelled.toLocalIterator())
    found = pages.select("page_id", "url", main_text.extract_main_text(F.col("html"), scores).alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without 100-byte strings that started earlier in the corpus."""
    cut = repeats.cut_repeats(spark, table(spark, root, "documents"))
    return cut.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language that most outdo the chance of their parts."""
    return collocations.top_collocations(spark, table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where the tokens of every document lie in sequences of up to 4,096, as read back from their files."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packing.pack_documents(table(spark, root, "documents"), model, end_id=2)
    stored = packing.write_sequences(spark, packed, scratch_path(spark))
    return stored.select(
        F.col("id").alias("doc_id"), "start", F.col("length").cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", F.lit(0).cast("long").alias("offset"),
    )
