"""Where jobs keep the tables they write: snapshots, summaries, corrected tables, audit logs.

Stored tables are Parquet folders under one store root. The root must be storage every executor
and the Spark driver share, and the same folder in every application: ``invlint.store.dir`` when
set, else the folder the cluster names in ``spark.checkpoint.dir``, else the session's warehouse
folder. A warehouse on the machine's own disk is accepted only when Spark runs on that machine.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The configured folder that every executor shares and that outlives the application.

    Raises ValueError on a cluster whose only candidate is a folder on the driver's own disk.
    """
    chosen = spark.conf.get("invlint.store.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if chosen:
        return chosen
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if urlparse(warehouse).scheme in ("", "file") and not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir or invlint.store.dir to storage that all executors share; "
            f"the warehouse folder {warehouse} is on the driver's own disk."
        )
    return warehouse


def store_root(spark: SparkSession, name: str) -> str:
    """Folder of one named store under the shared folder."""
    return posixpath.join(shared_dir(spark), "invlint", name)


def _located(spark: SparkSession, folder: str):
    """Hadoop's file system and path of a folder or file."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def source_store(spark: SparkSession, purpose: str, root: str) -> str:
    """The store for one purpose and one source folder.

    Its name holds a hash of the folder's full path, so that data sets in folders of one name keep
    their tables apart, and one folder has one store however its path is written.
    """
    storage, path = _located(spark, root)
    full = storage.makeQualified(path).toString()
    mark = hashlib.sha256(full.encode()).hexdigest()[:16]
    return store_root(spark, f"{purpose}-{posixpath.basename(root.rstrip('/'))}-{mark}")


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path of any file system is one file, not a folder."""
    storage, found = _located(spark, path)
    return storage.exists(found) and storage.getFileStatus(found).isFile()


def table_path(store: str, table: str) -> str:
    """Path of one stored table inside a store."""
    return posixpath.join(store, table)


def write_table(df: DataFrame, store: str, table: str) -> str:
    """Replace a stored table with ``df`` (an empty frame still stores its schema)."""
    path = table_path(store, table)
    df.write.mode("overwrite").parquet(path)
    return path


def write_part(df: DataFrame, store: str, table: str, part: str) -> DataFrame:
    """Add ``df`` to a stored table as the rows whose last column is ``part``; return the whole table.

    Rows that an earlier run added with the same value are replaced, all others stay, so a run that is
    made again changes nothing.
    """
    path = table_path(store, table)
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_table(df: DataFrame, store: str, table: str) -> str:
    """Append ``df`` to a stored table, creating it on first use."""
    path = table_path(store, table)
    df.write.mode("append").parquet(path)
    return path


def read_stored(spark: SparkSession, store: str, table: str) -> DataFrame:
    """Scan a stored table."""
    return spark.read.parquet(table_path(store, table))


def scratch_path(spark: SparkSession) -> str:
    """A new folder name in shared storage, removed when this application ends."""
    folder = posixpath.join(shared_dir(spark), "invlint", "steps", uuid.uuid4().hex)
    storage, path = _located(spark, folder)
    storage.mkdirs(path)
    storage.deleteOnExit(path)
    return posixpath.join(folder, "data")


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def shuffles_freed(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark delete a job's shuffle files when the job ends, not when their frame is collected."""
    return _settings(spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"})


def joins_filtered(spark: SparkSession) -> AbstractContextManager[None]:
    """Have joins leave out rows before they are shuffled, where a filter on the other side drops their key.

    Spark does so with a Bloom filter of the keys, by default only for inputs of 10 GB or more. Its size
    here, 4 MB, suits about five million keys; with more of them fewer rows are left out.
    """
    prefix = "spark.sql.optimizer.runtime.bloomFilter."
    values = {
        "applicationSideScanSizeThreshold": "64MB",
        "creationSideThreshold": "1TB",
        "expectedNumItems": "4000000",
        "numBits": str(2**25),
    }
    return _settings(spark, {prefix + name: value for name, value in values.items()})


def cut_lineage(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and return a frame that reads it back.

    Multi-step jobs use it so that their plans stay short, later steps know the true size of
    what they join, and a lost executor costs one step, not the whole lineage. The files are
    removed when the application ends.
    """
    path = scratch_path(spark)
    with shuffles_freed(spark):
        # A frame made before the setting keeps its shuffles, so this one is made anew.
        df.select("*").write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
