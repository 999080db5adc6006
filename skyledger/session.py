"""Spark session helpers and the shared folder used for intermediate output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit these jobs on any cluster size.  AQE re-plans joins and
# shuffle sizes from runtime statistics, skew-join splits hot partitions, and
# the session time zone is pinned so that dates never shift.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Size coalesced shuffle partitions by the advisory size rather than by
    # the number of cores, as recommended for busy clusters.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Schedules are wide (up to 27 columns); profiling and outlier statistics
    # aggregate every column at once, which needs more buffer fields than the
    # default limit of 100 for whole-stage code generation.
    "spark.sql.codegen.maxFields": "400",
}


def build_session(master: str = "local[*]", app_name: str = "skyledger",
                  shuffle_partitions: int = 8, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    On a cluster pass ``master=None`` and let spark-submit decide, and size
    ``shuffle_partitions`` to the data (about 128 MB of shuffle per task).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must publish or cut lineage write below this folder, which every
    executor can reach.  The setting is read from the session; on a cluster it is an error
    when it is missing, because a machine-local folder would not survive the
    loss of an executor.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder and spark.sparkContext.master.partition("[")[0] == "local":
        # One machine runs everything, so a folder of its own is shared by all.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder every executor can reach")
    return folder.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path below the shared folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"
