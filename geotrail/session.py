"""Session helpers: the shared work folder and lineage cuts.

Jobs that write tables or cut lineage use the folder the cluster names in
`spark.checkpoint.dir`. On a cluster that folder is shared storage; it is
read from the session and never replaced. Only a local-mode session without
the setting gets a fresh private folder, which is what tests rely on.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, making sure Spark uses it too."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            configured = None
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "before running jobs that write tables or cut lineage"
        )
    local = tempfile.mkdtemp(prefix="geotrail-")
    sc.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-used folder for one run of `job` under the shared folder."""
    return f"{shared_dir(spark)}/geotrail/{job}/run-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise `df` in the reliable checkpoint folder and return it.

    A reliable checkpoint survives the loss of executors, unlike a local one,
    and fixes the values of nondeterministic columns for every later reader.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
