"""Session construction and the shared work folder.

Jobs that write intermediate tables, stream checkpoints or report tables
place them under the folder named by ``spark.checkpoint.dir``. On a cluster
that setting must name shared storage (HDFS, S3, ...); a local session
without it gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "flowdeck", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution and a UTC clock.

    Event times in the logs are local wall-clock text; every job parses them
    as zone-less values, so the session zone only matters for broker
    timestamps, which are kept in UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for job state, from ``spark.checkpoint.dir``.

    When it is unset, the context's checkpoint folder is used if one was
    set. Otherwise a local-mode session gets a new private folder, registered
    as the context's checkpoint folder so later calls find it again; any
    other master is refused, because a machine-local folder is not visible
    to the executors of a cluster.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    existing = spark.sparkContext.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_CONF} to a folder on shared storage; "
            "flowdeck keeps stream checkpoints and job tables there")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="flowdeck-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the work root."""
    return f"{work_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: point it at the work root."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{work_root(spark)}/rdd")
