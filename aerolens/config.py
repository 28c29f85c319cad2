"""Session-derived settings: the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that materialise intermediate tables, checkpoints or commit logs put
    them under this folder, which every executor can reach. The setting is
    read from the session; it is never invented here.
    """
    path = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not path:
        path = spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; jobs that write tables need a shared folder"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext.checkpoint`` at the shared folder and return it."""
    path = shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{path}/rdd-checkpoints")
    return path


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, run-unique folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/aerolens/{job}/{uuid.uuid4().hex}"
