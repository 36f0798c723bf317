"""Session helpers: building a session and finding shared scratch space.

Work that must survive the loss of an executor (lineage cuts, streaming
checkpoints, round-trip exports) is written below the folder the cluster names
in ``spark.checkpoint.dir``.  The library never invents a machine-local folder:
when no checkpoint folder is configured, jobs that need one raise.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "vinledger", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Times are zone-less, so the session time zone is pinned to UTC; AQE is on
    so joins and aggregations re-plan at runtime (broadcast conversion,
    partition coalescing and skew-join splitting).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder configured for this session, if any."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def require_checkpoint_root(spark: SparkSession) -> str:
    root = checkpoint_root(spark)
    if not root:
        raise RuntimeError(
            "This job writes intermediate results; set spark.checkpoint.dir "
            "to a folder shared by the cluster.")
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared checkpoint folder."""
    root = require_checkpoint_root(spark).rstrip("/")
    return f"{root}/vinledger-{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise ``df`` once and return a DataFrame reading it back.

    The rows are written as a Parquet table in a fresh folder below the
    shared checkpoint folder: one pass, columnar, readable with column
    pruning and filter pushdown, and it survives the loss of any executor.
    (An RDD ``checkpoint`` would compute the plan twice and serialise rows
    one by one.)  Without a checkpoint folder the DataFrame is returned
    unchanged: still correct, only recomputed where it is reused.
    """
    spark = df.sparkSession
    if not checkpoint_root(spark):
        return df
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
