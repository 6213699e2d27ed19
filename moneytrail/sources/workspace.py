"""Where jobs keep intermediate tables, checkpoints and stream state.

A cluster names a shared folder in ``spark.checkpoint.dir``; every run takes a new,
uniquely named folder inside it, so runs never overwrite one another and nothing is
written to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; fails when the session names none."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder path for one run of ``name`` inside the shared folder."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
