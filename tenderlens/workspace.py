"""Where jobs write their outputs: a fresh folder under the cluster's shared folder.

The shared folder is the session's checkpoint folder (``spark.checkpoint.dir``),
which every executor can reach. A local session without one gets a new folder
under the local temporary folder; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder every executor can reach; "
            "tenderlens writes its intermediate and output tables there."
        )
    folder = tempfile.mkdtemp(prefix="tenderlens-")
    spark.sparkContext.setCheckpointDir(folder)
    return (spark.sparkContext.getCheckpointDir() or folder).rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``; nothing is written there yet."""
    return f"{shared_folder(spark)}/tenderlens-runs/{job}-{uuid.uuid4().hex[:12]}"


def scratch_table(spark: SparkSession) -> str:
    """A new, unused path for an intermediate table under the shared folder."""
    return f"{shared_folder(spark)}/tenderlens-intermediate/{uuid.uuid4().hex}"
