"""Where jobs keep intermediate and output tables.

Jobs that cut lineage or publish tables write under the shared folder that the
cluster names in ``spark.checkpoint.dir``. Only a local session without that
setting gets a folder of its own, made on this machine for this run.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local folder only when
    the session runs in local mode and none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return sc.getCheckpointDir().rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint folder (not created)."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def output_root(spark: SparkSession, name: str) -> str:
    """The folder in which a job publishes its outputs, below the configured checkpoint folder.

    It is the same for every call and every session with that setting, so a call replaces what the
    one before published. A local session without the setting has a folder of its own.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return f"{(configured or checkpoint_root(spark)).rstrip('/')}/{name}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame to the reliable checkpoint folder.

    The result survives the loss of executors and reads back with the same
    partitions and row order, so expressions that depend on row position give
    the same answer however often they are evaluated.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written_table(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame under the checkpoint folder and read it back.

    Like a checkpoint it survives the loss of executors. Spark also knows the size of
    files, so it broadcasts a small table in a join and shuffles a large one.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
