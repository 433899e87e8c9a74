"""Session settings and the shared work area.

Every job pins the session time zone to UTC: calendar dates and hours of day
in this library are UTC dates and hours, whatever the cluster's default.

Jobs that must write (model tables, landing folders, stream checkpoints,
lineage cuts) write under the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting (a laptop or
a test) gets a private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"

_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": UTC,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A response body may repeat a key; the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job relies on (UTC, adaptive execution)."""
    for key, value in _SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "flightgauge",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or fetch a session with this library's settings.

    On a cluster leave ``master`` unset and let the submitter decide; the
    shuffle partition count then stays whatever the cluster configured.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in _SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def _context(spark: SparkSession):
    """The SparkContext of a classic session; None on a Spark Connect session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``, which all executors must share.

    A local session without that setting gets a private folder. A cluster
    session without it is refused: its executors would each write to their own disk.
    """
    sc = _context(spark)
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and sc is not None:
        root = sc.getCheckpointDir()
    if not root:
        if sc is None or not sc.master.startswith("local[") and sc.master != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="flightgauge-")
    if sc is not None and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_area(spark: SparkSession, job: str) -> str:
    """A new folder name for one run of ``job`` inside the shared folder; writers create it."""
    return f"{checkpoint_root(spark)}/flightgauge/{job}/{uuid.uuid4().hex}"
