"""Session helpers: the settings every job relies on, and where jobs write their tables."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs assume: UTC wall clock, adaptive execution with skew-join splitting,
# Arrow for the few pandas-backed steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

OUTPUT_DIR_CONF = "spark.kiln.output.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the jobs expect (static settings are left alone)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Jobs cut long lineages by checkpointing or by writing tables below this folder, so it must be
    a shared file system path. Only a session that runs in one process gets a temporary folder if
    none is set; on a cluster a session without it is misconfigured.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir adds a per-context sub-folder; its parent is the shared folder
        return current.rstrip("/").rsplit("/", 1)[0]
    if re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
        root = tempfile.mkdtemp(prefix="kiln-")
        sc.setCheckpointDir(root)
        return root
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder (for example an HDFS or object store path)"
    )


def output_dir(spark: SparkSession, name: str) -> str:
    """Folder for a job's written table: ``spark.kiln.output.dir`` if set, else below the checkpoint folder."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = checkpoint_root(spark) + "/kiln-tables"
    return f"{root.rstrip('/')}/{name}"


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, run-unique folder below the checkpoint folder for intermediate tables."""
    return f"{checkpoint_root(spark)}/kiln-scratch/{name}-{uuid.uuid4().hex[:12]}"
