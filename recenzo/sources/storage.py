"""Where jobs write their outputs and cut lineage.

Outputs go under the shared folder the cluster names in
``spark.checkpoint.dir``, read from the session. Only when a local session
has none (as in tests and single-machine runs) is a fresh folder made and
registered as the session's checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up for local sessions that lack one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster job needs a shared folder for its outputs"
        )
    local = tempfile.mkdtemp(prefix="recenzo-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run's outputs under the checkpoint folder."""
    base = checkpoint_dir(spark)
    return _join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def _join(base: str, leaf: str) -> str:
    if "://" in base:
        return base.rstrip("/") + "/" + leaf
    return os.path.join(base, leaf)


def materialize(df):
    """Checkpoint ``df`` into the shared checkpoint folder and cut its lineage.

    Used where one computed table feeds several later steps, so the source is
    not scanned and parsed again for each of them.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
