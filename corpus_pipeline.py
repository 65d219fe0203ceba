"""Preparation of a training corpus: from raw documents to shuffled-read token files.

Each stage takes (spark, docs, root) and returns a DataFrame; ``run`` writes every stage's result
as Parquet and hands the stored table to the next, so a lost executor never costs more than the
stage at hand. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invlint.llm import decontamination, jaccard, jobs, mixing, repetition
from invlint.sources.store import cut_lineage, store_root


def drop_repetitive(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the rules on repetition, length and symbols keep."""
    # Texts are long: the usual 10,000 rows in an Arrow batch take too much of a task's memory.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return repetition.keep_varied(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of every group that is alike to 0.8 on five-word shingles."""
    return jaccard.keep_one(spark, docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of benchmark items; those made up of them mostly are dropped."""
    clean = decontamination.remove_items(docs, jobs.table(spark, root, "benchmark"))
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the 5:2:1 mix of their sources takes them."""
    return mixing.take_mix(spark, docs)


def write_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Writes the token files, which stay, and returns where each document lies in them."""
    folder = posixpath.join(store_root(spark, "token-files"), uuid.uuid4().hex)
    model = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # The Python workers go on to other stages with what they remember, so it is kept small.
    return jobs.written_tokens(spark, docs, folder, model, remembered=200_000)


STAGES = [
    ("quality rules", drop_repetitive),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mix", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``<root>/documents.parquet`` and return the last one's result."""
    docs = jobs.table(spark, root, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(spark, stage(spark, docs, root))
    return docs
