"""Spark session settings and the shared work folder used by the jobs.

Jobs that write tables (layouts, snapshots, stream sinks and checkpoints) put
them under the folder named by ``spark.checkpoint.dir``.  On a cluster that
setting points at shared storage every executor can reach; the library only
picks a local folder itself when the session has none, as in tests.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the library is designed around: adaptive execution (runtime
# coalescing of shuffle partitions, skew-join splitting, broadcast conversion
# from measured sizes), UTC session time and Arrow for the few pandas paths.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "crankset",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session.  Without it, a session whose
    tasks all run on this machine gets a fresh local folder.  On a cluster that is
    an error: executors would write to disks that others cannot read.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[[^]]*\])?", context.master):
        raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share.")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="crankset-"))
    return context.getCheckpointDir()


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, under the checkpoint root."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{job}/{uuid.uuid4().hex}"


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, its lineage cut.

    A lost executor then costs a reread, not a recomputation, and a table that
    feeds several later steps is computed once.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
