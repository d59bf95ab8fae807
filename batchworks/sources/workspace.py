"""Where jobs keep the tables and checkpoints they write for themselves.

Jobs that maintain state (streaming checkpoints, merged tables, ingested
feeds) keep it under the session's ``spark.checkpoint.dir``, a folder shared
by the whole cluster, never a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any store that Spark can read."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def new_run_folder(spark: SparkSession, job_name: str) -> str:
    """A fresh folder for one run of ``job_name`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/batchworks/{job_name}/{uuid.uuid4().hex}"
