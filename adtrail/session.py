"""Session helpers: a local session for tests and tools, and lineage cuts through the
cluster's shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session configured like the cluster jobs expect: UTC session zone, AQE on,
    UI off. A checkpoint folder is set only when the environment did not name one."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("adtrail")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. On a local master with none set, create a
    fresh one under the temporary folder; on a cluster the folder must be configured
    (``spark.checkpoint.dir``), since machine-local folders are not shared."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="adtrail-ckpt-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for job outputs (sinks, stream checkpoints), beside the shared
    checkpoint folder unless ``adtrail.work.dir`` names another root."""
    root = spark.conf.get("adtrail.work.dir", None)
    if not root:
        root = ensure_checkpoint_dir(spark).rstrip("/") + "/adtrail-work"
    path = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint, so that a plan
    that reads it several times does not recompute it and a lost executor does not force
    a replay from the raw source."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
