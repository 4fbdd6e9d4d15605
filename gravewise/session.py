"""Spark session settings and small session helpers."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job here relies on.  AQE re-plans joins at run time (it turns a
# sort-merge join into a broadcast only after measuring the smaller side, and
# splits skewed shuffle partitions), and all timestamps are read in UTC.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "gravewise", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Clusters name it in ``spark.checkpoint.dir``; that setting is always used when
    present.  A local session without it gets a private folder, so iterative jobs
    can still cut their lineage; a cluster session raises an error, as executors
    cannot see the driver's temporary folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all "
                         "executors share")
    local = tempfile.mkdtemp(prefix="gravewise-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint area for a written table."""
    base = checkpoint_dir(spark)
    suffix = os.urandom(6).hex()
    return f"{base.rstrip('/')}/{name}-{suffix}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``gravewise`` importable in the Python workers of this application.

    Jobs that run pandas functions on executors need the package there.  When it
    is not installed on the cluster, a zip of it is added with ``addPyFile``
    (Spark distributes it to every executor); this happens once per application.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import zipfile

    import gravewise
    pkg_dir = os.path.dirname(os.path.abspath(gravewise.__file__))
    parent = os.path.dirname(pkg_dir)
    out_dir = tempfile.mkdtemp(prefix="gravewise-pkg-")
    path = os.path.join(out_dir, "gravewise.zip")
    with zipfile.ZipFile(path, "w") as z:
        for root, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(root, f)
                    z.write(full, os.path.relpath(full, parent))
    sc.addPyFile(path)
    _SHIPPED.add(app)


def materialize(df):
    """Reliable checkpoint computed once.

    ``checkpoint()`` runs the plan to count it and again to write it unless the
    data is persisted, so it is persisted for the duration of the write.  The
    result reads from the checkpoint folder, with the lineage cut.
    """
    checkpoint_dir(df.sparkSession)
    df = df.persist()
    try:
        out = df.checkpoint(eager=True)
    finally:
        df.unpersist()
    return out
