"""Spark session settings and the shared scratch folder.

Jobs need a folder that every executor can reach for streaming checkpoints,
sink output and lineage cuts.  That folder is the one the cluster names in
``spark.checkpoint.dir``; :func:`scratch_path` reads it from the session and
hands out a fresh sub-folder per run.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

#: Session settings every job relies on.  JSON objects in the logs may repeat
#: a field name; the last value wins, which needs duplicate keys allowed when
#: JSON text is parsed into VARIANT values.
REQUIRED_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def apply_required_conf(spark: SparkSession) -> None:
    """Set the session options the decoders depend on."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def build_session(
    master: str | None = None,
    app_name: str = "trafficlens",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with adaptive execution on and the UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        **REQUIRED_CONF,
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_required_conf(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Falls back to the SparkContext checkpoint directory.  A single-machine
    (``local``) session without either gets a new temporary folder, which it
    records as its ``spark.checkpoint.dir``; on a cluster a missing setting
    is an error, as a machine-local folder would not survive a lost executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and _is_local(spark):
        root = tempfile.mkdtemp(prefix="trafficlens-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster; "
            "streaming checkpoints and sink output are kept there"
        )
    return root.rstrip("/")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    Stages that run Python code of this package on executors (the Avro
    codec) need it on the workers' path.  When the package was not deployed
    with ``--py-files``, it is zipped once per application and added with
    ``addPyFile``, which Spark distributes to every executor.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="trafficlens-pkg-")
    archive = os.path.join(staging, "trafficlens.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    rel = os.path.relpath(full, os.path.dirname(package_dir))
                    zf.write(full, rel)
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/trafficlens/{name}-{uuid.uuid4().hex[:12]}"
