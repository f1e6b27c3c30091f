"""Session-level helpers: where jobs keep their state, and how tables are located.

Jobs never pick a machine-local folder. Streaming checkpoints, staged tables
and sink folders live under the shared folder the cluster names in
``spark.checkpoint.dir``; each run takes a fresh sub-folder so two runs never
share state by accident.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder configured for this session.

    Looks at the session conf first and then at the SparkContext, which is
    where ``SparkContext.setCheckpointDir`` records it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "logtide", job, uuid.uuid4().hex)


def table_path(base_dir: str, name: str) -> str:
    """Location of a stored table: ``<base_dir>/<name>.parquet``."""
    return os.path.join(base_dir, f"{name}.parquet")
