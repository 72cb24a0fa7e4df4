"""Spark session settings and per-run working folders.

Jobs that write tables need a folder every executor can reach.  On a cluster
that is the shared folder named by ``spark.checkpoint.dir``; the library never
invents a machine-local folder there.  Only a local-mode session without that
setting (tests, a laptop) gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings the jobs are designed for: adaptive execution (runtime partition
#: coalescing, skew-join splitting, broadcast conversion), UTC session time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "callboard",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a local one only if allowed.

    The folder comes from ``spark.checkpoint.dir`` (or a directory already
    given to ``SparkContext.setCheckpointDir``).  When neither is set and the
    session runs in local mode, a new temporary folder is created and
    registered; on a cluster a missing setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None) or \
        spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors before running jobs that write tables")
    local = tempfile.mkdtemp(prefix="callboard-")
    spark.conf.set("spark.checkpoint.dir", local)
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new folder name under the checkpoint root for one run of ``job``; Spark creates it on writing."""
    return f"{checkpoint_root(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"
