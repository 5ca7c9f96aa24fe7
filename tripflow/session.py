"""Session settings and work folders.

Trip times carry no zone, so the session is pinned to UTC: hour buckets then
align to UTC hours. Work folders for tables, checkpoints and staged files live
under the shared folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tripflow import fs

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "tripflow", extra: dict | None = None) -> SparkSession:
    """Create or get a session with the settings every job here relies on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs need to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    # Thousands of dropped files are listed by a few tasks a core, not by a task for each file.
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(4 * spark.sparkContext.defaultParallelism))
    return spark


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold within the block; streams started in it keep them."""
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job state: ``spark.checkpoint.dir`` of the session.

    Where a local session names none, a fresh local folder is created and
    registered as the checkpoint folder. On a cluster it must be set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tripflow-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared root for one run of a job."""
    path = f"{shared_root(spark)}/tripflow/{name}-{uuid.uuid4().hex[:12]}"
    fs.mkdirs(spark, path)
    return path


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``tripflow`` importable by Python workers of this session.

    Jobs that run Python inside tasks (the Avro codec) need the package on the
    executors. Deployments usually pass it with ``--py-files``; when they have
    not, a zip of the installed package is added to the session once.
    """
    app = spark.sparkContext.applicationId
    if app in _shipped:
        return
    import tripflow
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(tripflow.__file__))
    out_dir = tempfile.mkdtemp(prefix="tripflow-code-")
    zip_path = os.path.join(out_dir, "tripflow.zip")
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, dirs, files in os.walk(pkg_dir):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.join("tripflow", os.path.relpath(full, pkg_dir)))
    spark.sparkContext.addPyFile(zip_path)
    _shipped.add(app)
