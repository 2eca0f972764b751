"""Session settings and shared-folder resolution.

Every public entry point calls :func:`prepare` so answers do not depend on the
host time zone and adaptive execution can split skewed joins at run time.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_SESSION_DEFAULTS = {
    # Ratings years and epoch conversions are defined in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Re-plan joins and partition counts from real shuffle sizes.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # One film can hold a large share of all ratings: let AQE split it.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Jobs cache shared intermediates (parsed lines, batch events, totals);
    # let AQE coalesce and re-plan inside those cached plans as well.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Merges put kept and updated rows together by a union. If adaptive execution re-plans one
    # side only, the sides no longer have equally many partitions to be paired one by one.
    "spark.sql.unionOutputPartitioning": "false",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on (idempotent)."""
    for key, value in _SESSION_DEFAULTS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster that folder must be set (it is the only place every executor
    can reach). On a local master with no setting a fresh scratch folder is
    created and registered, which is what tests rely on.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    scratch = tempfile.mkdtemp(prefix="reelstats-")
    sc.setCheckpointDir(scratch)
    return sc.getCheckpointDir() or scratch


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


def local_os_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path
