"""Shared-folder helpers: reliable checkpoints and scratch space.

Lineage is cut with reliable checkpoints in the shared folder named by the
session's ``spark.checkpoint.dir`` so that a lost executor never loses state
that later stages depend on. Scratch tables (round trips, staged files) go in a
fresh sub-folder of the same shared folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder, registering it if needed.

    The folder comes from ``SparkContext.getCheckpointDir()`` or, failing that,
    from the ``spark.checkpoint.dir`` setting. Without either there is no
    shared folder, and the caller must configure one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir to a folder every executor can reach"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def shared_root(spark: SparkSession) -> str:
    """The shared folder itself (the configured checkpoint folder)."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark).rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder for one run of one job, under the shared folder."""
    checkpoint_root(spark)
    return f"{shared_root(spark)}/ordermart-scratch/{purpose}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder as Parquet and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation. Readers
    fetch only the columns they use.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
