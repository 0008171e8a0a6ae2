"""Session helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A small side is broadcast only when its row count is at most this bound;
# beyond it the join runs as a shuffle join on the same keys.
DEFAULT_BROADCAST_ROWS = 2_000_000


def work_dir(spark: SparkSession) -> str:
    """Shared folder for intermediate tables and job outputs.

    Uses the cluster's ``spark.checkpoint.dir``. When the session has none
    (a local run or a test), a fresh folder is created and registered as the
    checkpoint folder so later calls agree.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir().rstrip("/")
    local = tempfile.mkdtemp(prefix="tessera-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the work folder for one run of a job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only if it holds at most ``max_rows`` rows.

    The side is first checkpointed to the shared work folder, so counting it
    and joining with it do not compute it twice (and a lost executor does not
    recompute its lineage).  A larger side is returned unmarked and the join
    falls back to a shuffle join on the same keys.
    """
    work_dir(df.sparkSession)
    df = df.checkpoint(eager=True)
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def write_parquet(df: DataFrame, path: str, *, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet folder (replacing it) and return the stored table."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (vectorised UDFs).

    Zips the package once per SparkContext into the work folder and adds it
    with ``addPyFile``; a package already installed on the workers shadows
    nothing, since the zip holds the same code.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target = fresh_dir(spark, "pyfiles")
    local = target[len("file:"):] if target.startswith("file:") else target
    if "://" in local:
        # Non-local work folder: build the zip beside the driver and let Spark ship it.
        local = tempfile.mkdtemp(prefix="tessera-pyfiles-")
    os.makedirs(local, exist_ok=True)
    path = os.path.join(local, "tessera.zip")
    with zipfile.ZipFile(path, "w") as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(path)
    _SHIPPED.add(key)
