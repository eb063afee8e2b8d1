"""Writing stores: appends, versioned rewrites and report snapshots.

A rewrite (deduplicated store, merged feedback, columnar import, report
snapshot) never deletes the data it replaces.  Each run writes a new
version folder ``v-<epoch ms>-<id>`` under the store's root and readers
take the newest version that finished (it holds ``_SUCCESS``).  A failed
or retried run therefore leaves the previous version readable, and two
runs never write into the same folder.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

SUCCESS = "_SUCCESS"


def filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = filesystem(spark, path)
    return bool(fs.exists(hpath))


def new_version_path(root: str) -> str:
    return f"{root.rstrip('/')}/v-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:12]}"


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest finished version folder under root, or None (reading creates nothing)."""
    fs, hpath = filesystem(spark, root)
    if not fs.exists(hpath):
        return None
    done = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v-"):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), SUCCESS)
            if fs.exists(marker):
                done.append(name)
    if not done:
        return None
    return f"{root.rstrip('/')}/{max(done)}"


def write_version(df: DataFrame, root: str, fmt: str = "parquet",
                  partition_by: list[str] | None = None, **options) -> str:
    """Write df as a new version of the store at root and return its folder."""
    path = new_version_path(root)
    writer = df.write.mode("errorifexists").format(fmt)
    for key, value in options.items():
        writer = writer.option(key, value)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def check_readable(spark: SparkSession, path: str, schema) -> None:
    """Raise if an existing store cannot be read; a missing store is fine."""
    if not path_exists(spark, path):
        return
    spark.read.schema(schema).parquet(path).limit(1).collect()


def append_rows(df: DataFrame, store: str, schema) -> str:
    """Append df to a Parquet store, refusing a store that cannot be read.

    An append only adds files; an unreadable store is reported instead of
    being replaced, and a missing store is created by the first append.
    """
    check_readable(df.sparkSession, store, schema)
    df.select(*[f.name for f in schema.fields]).write.mode("append").parquet(store)
    return store


def with_stored_rows(df: DataFrame, store: str | None, schema) -> DataFrame:
    """df and the rows that earlier runs appended to a store; a missing store adds none."""
    spark = df.sparkSession
    if store is None or not path_exists(spark, store):
        return df
    return df.unionByName(spark.read.schema(schema).parquet(store))


def _attempts(spark: SparkSession, folder: str) -> list[str]:
    fs, hpath = filesystem(spark, folder)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        if status.isDirectory() and status.getPath().getName().startswith("attempt="):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), SUCCESS)
            if fs.exists(marker):
                found.append(f"{folder}/{status.getPath().getName()}")
    return sorted(found)


def write_batch_once(df: DataFrame, root: str, batch: int | str, partition_by: list[str] | None = None) -> bool:
    """Store a batch exactly once under root, also when the batch is retried.

    A batch is known by its number or name.  Each attempt writes its own
    folder; a batch whose earlier attempt finished is skipped, and readers
    take only the first finished attempt of each batch.  Returns whether
    this call wrote the batch.
    """
    name = f"{batch:012d}" if isinstance(batch, int) else batch
    folder = f"{root.rstrip('/')}/batch={name}"
    if _attempts(df.sparkSession, folder):
        return False
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{folder}/attempt={uuid.uuid4().hex}")
    return True


def committed_batches(spark: SparkSession, root: str) -> dict[str, str]:
    """The first finished attempt folder of every stored batch by the batch's name, in order."""
    fs, hpath = filesystem(spark, root)
    if not fs.exists(hpath):
        return {}
    paths = {}
    for status in sorted(fs.listStatus(hpath), key=lambda s: s.getPath().getName()):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch="):
            done = _attempts(spark, f"{root.rstrip('/')}/{name}")
            if done:
                paths[name.removeprefix("batch=")] = done[0]
    return paths


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """All stored batches under root as one table (empty when none)."""
    return read_folders(spark, root, list(committed_batches(spark, root).values()), schema)


def read_folders(spark: SparkSession, root: str, paths: list[str], schema) -> DataFrame:
    """Some of the folders under root as one table, in the schema's column order (empty when there are none)."""
    if not paths:
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).option("basePath", root).parquet(*paths)
            .select(*[f.name for f in schema.fields]))


def append_new(df: DataFrame, root: str, schema, key: str) -> None:
    """Append the rows whose key the store does not hold yet, as one batch.

    The batch appears when it is complete, so a run that failed leaves nothing behind and a
    repeated run adds nothing twice.
    """
    held = read_batches(df.sparkSession, root, schema).select(key)
    new = df.join(held, key, "left_anti").select(*[f.name for f in schema.fields])
    write_batch_once(new, root, new_version_path("").strip("/"))


class OwnVersions:
    """Version folders one writer created in this run, keeping only the newest few.

    A stream that republishes a snapshot after every micro-batch would
    otherwise leave one folder per batch.  Only folders this writer itself
    created in this run are ever removed, and the newest ``keep`` stay, so
    a reader that just picked the previous version can still finish.
    """

    def __init__(self, spark: SparkSession, keep: int = 2):
        self.spark, self.keep, self.paths = spark, keep, []

    def add(self, path: str) -> None:
        self.paths.append(path)
        while len(self.paths) > self.keep:
            old = self.paths.pop(0)
            fs, hpath = filesystem(self.spark, old)
            fs.delete(hpath, True)
