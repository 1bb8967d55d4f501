"""Session helpers: table paths and the checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside the folder ``root``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table of a folder of tables."""
    return spark.read.parquet(table_path(root, name))


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Deal the rows of a scan over ``partitions`` tasks, if a number is given
    here or in the setting ``recordlens.input.partitions``.

    Only worth its shuffle for a table stored as one file and row group, which
    a single task would otherwise read and parse.
    """
    wanted = partitions or int(df.sparkSession.conf.get("recordlens.input.partitions", "0"))
    return df.repartition(wanted) if wanted else df


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session, setting it up if needed.

    The folder named by ``spark.checkpoint.dir`` is used when the cluster sets
    one.  Only a local-mode session without that setting gets a fresh private
    folder, because a machine-local folder is useless to remote executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors "
            "before running iterative or streaming jobs"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="recordlens-ckpt-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the checkpoint folder for intermediate
    tables; nothing is ever written there twice."""
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut a DataFrame's lineage with a reliable checkpoint into the shared
    checkpoint folder, computing its plan only once.

    An eager checkpoint of an unpersisted plan runs it twice (for the count
    and again for the checkpoint write); persisting first makes the write
    read the cached blocks, which are released as soon as the checkpoint
    files exist.
    """
    checkpoint_dir(df.sparkSession)
    cached = df.persist()
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
