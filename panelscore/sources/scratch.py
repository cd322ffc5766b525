"""Utilities for persisting intermediate results so that they survive executor loss."""

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

_SCRATCH_DIR_LOCK = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _SCRATCH_DIR_LOCK:
        scratch_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if scratch_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            scratch_dir = tempfile.mkdtemp(prefix="panelscore-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame, preserving its partitioning and row order."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame by writing it to Parquet and reading it back.

    Use this for results about as large as the panel: the files are much smaller than a
    checkpoint, and downstream reads benefit from column pruning. Also use it for iterative
    joins, where a checkpoint would propagate a size estimate that is squared on each iteration.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "spool")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
