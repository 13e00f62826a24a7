"""Session helpers: building a session, the shared checkpoint folder, scratch paths and
size-checked broadcasts.

Everything that cuts lineage or writes intermediate tables goes to the folder the cluster
names in ``spark.checkpoint.dir``; a machine-local folder is only used for local masters
where that setting is absent (tests on a laptop).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a per-file lookup table (one row per feed file) may hold before we
# stop broadcasting it and fall back to a shuffled join.
MAX_BROADCAST_ROWS = 200_000


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "billwise", driver_memory: str = "8g") -> SparkSession:
    """A session configured the way the jobs expect: UTC, adaptive execution, no web UI."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, let Spark split skewed joins everywhere, keep generated code
    small enough to be compiled and make sure a checkpoint folder is set."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # Split a very large client's share of a join even where an aggregate follows the join.
    spark.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
    # The JVM only interprets methods above this size, which makes cleaning lines several times slower.
    # Spark then splits the same expressions into smaller methods.
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
    checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder: the session's ``spark.checkpoint.dir`` when set.

    Only a local master without that setting gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="billwise-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for intermediate output of one run, in shared storage.

    ``billwise.work.dir`` overrides the location; otherwise a ``billwise-work`` folder next to
    the checkpoint folder is used.
    """
    base = spark.conf.get("billwise.work.dir", None)
    if not base:
        base = checkpoint_dir(spark).rstrip("/") + "/billwise-work"
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when its row count, checked here, is within ``max_rows``.

    Callers pass small materialized tables (checkpointed lookups); above the bound the
    plain DataFrame is returned and Spark plans a shuffled join, with adaptive execution
    splitting skewed partitions.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df
