"""Session-level settings the jobs rely on: the shared work folder and size bounds."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Largest code list, in rows, that a lookup ships to every task as a broadcast.
# The four lists hold about a thousand entries; the bound leaves ample room while
# keeping a broadcast far below executor memory.
MAX_BROADCAST_ROWS = 2_000_000


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by the session.

    On a cluster ``spark.checkpoint.dir`` must name storage every executor sees.
    Only a local session without the setting gets a fresh private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starforge-ckpt-"))
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run's stored tables, under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/starforge-runs/{name}-{uuid.uuid4().hex[:12]}"
