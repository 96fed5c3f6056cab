"""Session helpers: time zone, shared work folders and lineage cuts."""

from __future__ import annotations

import os
import re
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Stored timestamps are naive UTC wall-clock values; every zone conversion in this library is
    explicit, so epoch arithmetic must not depend on the machine's zone.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at shared storage. Only a local session may leave it
    unset; then a fresh local folder is taken and recorded in the session.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        if not re.fullmatch(r"local(\[[^-]*\])?", spark.sparkContext.master):
            raise ValueError(f"{CHECKPOINT_CONF} must name a folder that all executors share")
        path = tempfile.mkdtemp(prefix="quarry-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, path)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder under the shared folder for one job's staged files."""
    base = shared_dir(spark).rstrip("/")
    path = f"{base}/quarry-work/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder so that iterative plans stay short and a
    lost executor does not replay the whole loop."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED_KEY = "spark.quarry.pyfiles"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (as ``--py-files`` would), once per session.

    Operators that run Python inside tasks call this. The archive is built beside the session's
    driver, and Spark's own file server hands it to the executors.
    """
    if spark.conf.get(_SHIPPED_KEY, None):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    base = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="quarry-pyfiles-")), "quarry")
    archive = shutil.make_archive(base, "zip", root_dir=os.path.dirname(package_dir),
                                  base_dir=os.path.basename(package_dir))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_KEY, archive)
