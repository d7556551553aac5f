"""Session helpers: checkpoint location and a session builder for local runs."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The context's checkpoint folder, from ``spark.checkpoint.dir`` when the cluster names one.

    When the setting is absent, a ``_checkpoints`` folder under the session's
    warehouse directory (the shared location of managed tables) is registered.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = sc.getConf().get(CHECKPOINT_CONF, None)
    if not path:
        path = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir()


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared checkpoint folder and cut its lineage.

    Lost executors then re-read the checkpoint instead of recomputing (and possibly
    re-sampling) the plan behind it.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written_table(df: DataFrame) -> DataFrame:
    """The same rows, written as Parquet under the shared checkpoint folder and read again.

    Unlike a checkpoint it is computed once, and its size is known, so later joins
    choose their side to broadcast by it. The order of rows and partitions may change.
    """
    path = os.path.join(checkpoint_dir(df.sparkSession), f"table-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_session(
    app: str = "billflow", cores: int = 8, shuffle_partitions: int = 8, checkpoint: str | None = None
) -> SparkSession:
    """A local session configured as the jobs expect (UTC, AQE, no UI)."""
    builder = SparkSession.builder
    if checkpoint:
        builder = builder.config(CHECKPOINT_CONF, checkpoint)
    return (
        builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
