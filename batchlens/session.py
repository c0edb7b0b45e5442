"""Session helpers: scratch storage on the cluster's shared checkpoint folder.

Jobs that must cut lineage (``DataFrame.checkpoint``) or materialise an
intermediate table write under the folder named by ``spark.checkpoint.dir``.
That folder is shared by all executors, so a lost executor never loses a
materialised result.  The library never picks a machine-local folder itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder, activating it if only configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY)
    if not configured:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set: point it at a folder on storage shared by all executors"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one materialised table."""
    return f"{checkpoint_root(spark)}/batchlens/{name}-{uuid.uuid4().hex}"


def build_session(app_name: str = "batchlens", master: str | None = None, **conf: str) -> SparkSession:
    """Build a session with the settings the jobs are tuned for.

    Adaptive execution stays on so that joins switch to broadcast only after the
    runtime size of a side is known, skewed join partitions are split, and
    small shuffle partitions are coalesced.  Dates derived from epoch values are
    computed in UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
