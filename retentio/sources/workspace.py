"""Where jobs keep checkpoints and write their outputs.

On a cluster, checkpoints and written tables must live in a shared folder that
survives the loss of an executor. The folder comes from the session setting
``spark.checkpoint.dir``. Only a local-mode session without that setting (a
test or a laptop run) gets a fresh private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _configured_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    return value or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure reliable checkpoints have a folder and return it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = _configured_dir(spark)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="retentio-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir must name a shared folder for checkpoints and outputs")


def output_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """Folder for a job's written tables and reports.

    An explicit ``out_dir`` wins. Otherwise a new folder named after the job is
    made under the shared checkpoint folder, so reruns never overwrite each other.
    """
    if out_dir:
        return out_dir.rstrip("/")
    base = _configured_dir(spark) or ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/retentio-output/{job}-{uuid.uuid4().hex[:12]}"
