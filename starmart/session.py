"""Session settings and the shared working folder.

The library writes state (landing tables, snapshots, facts, stream checkpoints)
only below the folder named by ``spark.checkpoint.dir``, which on a cluster must
be shared storage. A local session without that setting gets a fresh temporary
folder, as tests need; a cluster session without it is refused.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings the engine relies on: UTC wall-clock times, ANSI arithmetic (overflow
# raises instead of wrapping), adaptive execution for runtime join choice,
# partition coalescing and skew splitting.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "starmart",
                  shuffle_partitions: int | None = None, **extra: str) -> SparkSession:
    """Create or reuse a session with the engine's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_CONF)
    conf.setdefault("spark.ui.enabled", "false")
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra)
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for k, v in SESSION_CONF.items():
        if k.startswith("spark.sql."):
            spark.conf.set(k, v)


_LOCAL_ROOTS: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for state and lineage cuts, from the session."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; name a shared folder for warehouse state")
        key = id(spark.sparkContext)
        if key not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="starmart-")
        root = _LOCAL_ROOTS[key]
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result to a fresh folder below the checkpoint root and read it back.

    This cuts the lineage, so a lost executor costs no more than one stage, and gives the planner the true size.
    """
    path = f"{new_workspace(df.sparkSession, name)}/data"
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of a stateful job."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/starmart/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        local = path[len("file:"):]
        os.makedirs(local, exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
