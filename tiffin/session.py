"""Session construction and the shared work folder.

Jobs that write tables (line table, quarantine, snapshots, stream
checkpoints) put them under the folder the cluster names in
``spark.checkpoint.dir``; that folder is shared by all executors, so a
lost executor never loses a written table.  Only a local session without
the setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "tiffin",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session configured the way the jobs expect: UTC, adaptive execution,
    ANSI arithmetic and no web UI."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from the session; when it is unset and the session runs in local
    mode (tests, a laptop), a fresh folder is made and registered so that
    ``DataFrame.checkpoint`` and streaming checkpoints work.  A cluster
    session without the setting is an error: a machine-local folder would
    not survive the loss of that machine.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = root.get() if root.isDefined() else None
    if root:
        return str(root).rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster; "
            "tiffin writes its tables and stream checkpoints there")
    root = tempfile.mkdtemp(prefix="tiffin-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set(CHECKPOINT_KEY, root)
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder."""
    return "/".join([checkpoint_root(spark), "tiffin", *parts])


def fresh_work_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under the shared checkpoint folder (one per run)."""
    return work_path(spark, *parts, uuid.uuid4().hex)


def materialize(df, name: str, **options):
    """Write df once as Parquet, with the writer's ``options``, under the shared checkpoint folder and read it back.

    This cuts the lineage of a table that several later steps read: it is
    computed once (``DataFrame.checkpoint`` without caching computes it
    twice), and the written copy survives the loss of any executor.
    """
    spark = df.sparkSession
    path = fresh_work_path(spark, "materialized", name)
    df.write.mode("errorifexists").options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)

