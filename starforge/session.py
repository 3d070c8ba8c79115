"""Session-level helpers: reliable checkpoints and size facts used for join choices."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder used to cut lineage, taken from ``spark.checkpoint.dir``.

    The cluster names this folder; it must be visible to every executor.
    Only a local-mode session with no setting gets a private temporary
    folder, because there the driver and executors share one file system.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="starforge-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def materialize(df: DataFrame, name: str = "staged", partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    This cuts lineage: later passes read the same rows (range partition
    bounds are sampled, so recomputing could split rows differently), and a
    lost executor re-reads the staged files instead of recomputing the
    sources.  Parquet keeps the staged data compressed and columnar and
    gives the planner real size statistics for join choices.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/staged/{name}-{uuid.uuid4().hex}"
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
