"""Spark session defaults and the shared folder for stored tables.

Jobs that write tables (ingest, stores, streams) put them under the folder the
cluster names in ``spark.checkpoint.dir``, which must be shared storage on a
cluster.  Only in local mode, and only when the setting is absent, a fresh
private folder is made for the session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Small shuffles keep several partitions (so small stages still run in
    # parallel); large ones are still coalesced to the advisory partition size.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Tables bucketed by admission also join on the day key without a shuffle.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "careday", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A Spark session with the library's recommended settings (see ``SESSION_DEFAULTS``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    In local mode with the setting absent, a new private folder is created and
    registered for the session, so tests and single-machine runs work.  On a
    cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not _is_local(spark):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="careday-ckpt-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


_OWNED: set[str] = set()


def job_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one call of a job that stores tables.

    No two calls share a folder, so a later call never touches what an earlier
    one returned.  Outputs under it may be replaced by this run (a retried step rewrites its
    own output); nothing outside such folders is ever replaced."""
    root = checkpoint_root(spark)
    folder = f"{root}/careday/{job}/run-{uuid.uuid4().hex}"
    _OWNED.add(folder.rstrip("/"))
    return folder


def owned_by_this_run(path: str) -> bool:
    """Whether ``path`` lies in a folder this run made with ``job_folder``."""
    p = path.rstrip("/")
    return any(p == f or p.startswith(f + "/") for f in _OWNED)
