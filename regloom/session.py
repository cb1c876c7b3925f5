"""Spark session settings and shared work folders.

Jobs that write intermediate or published tables put them under the shared
folder that the cluster names in ``spark.checkpoint.dir``.  A session without
that setting gets a private scratch folder only when it runs in local mode
(tests, a laptop); on a cluster the setting is required, because a
machine-local folder would not be visible to the other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

#: Settings every job relies on: adaptive execution (partition coalescing and
#: skew-join splitting for hot enterprises, postcodes and VAT groups), UTC
#: timestamps for link-cell versions, and no web UI.  Joins are broadcast only
#: from sizes measured at run time (adaptive execution reads the actual
#: shuffle output), never from file-size estimates made before the run; the
#: postcode lookups are broadcast by an explicit, row-count-checked hint.
RECOMMENDED_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


#: Starting points for a register of tens of terabytes on a large cluster:
#: many initial shuffle partitions that adaptive execution coalesces to about
#: 256 MB each, 256 MB input splits, and skew splitting for partitions five
#: times the median.  Broadcasts stay at Spark's size check; the postcode
#: lookups are broadcast only after their own row-count check.
LARGE_REGISTER_CONF = {
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
}


def build_session(master: str = "local[*]", app_name: str = "regloom",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session is local, a fresh scratch folder is set on the context; on a cluster
    an unset value is an error.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach")
    path = tempfile.mkdtemp(prefix="regloom-")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir()


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/regloom-runs/{job}-{uuid.uuid4().hex[:12]}"

