"""Where jobs keep their intermediate and output tables.

Jobs cut long lineages by writing tables, and streaming queries keep their
progress in checkpoints. Both live under the shared folder the cluster names in
``spark.checkpoint.dir``. A local session without that setting gets a fresh
temporary folder; a cluster session without it is an error, because a
machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[int, str] = {}
_SHARED: set[str] = set()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for job tables and checkpoints, as a URI or path."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            configured = current.rsplit("/", 1)[0]
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder (HDFS, S3, ...) for job tables"
        )
    key = id(spark.sparkContext)
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="tejado-")
        spark.sparkContext.setCheckpointDir(os.path.join(_LOCAL_FALLBACK[key], "rdd"))
    return _LOCAL_FALLBACK[key]


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under :func:`work_dir`."""
    return f"{work_dir(spark)}/tejado/{job}/run-{uuid.uuid4().hex}"


def stable_dir(spark: SparkSession, job: str, source: str) -> str:
    """A folder that stays the same across runs of ``job`` over the same input.

    Jobs whose outputs replace earlier outputs (per-crawl CSV files, the current
    snapshot) write here, keyed by the input folder so that runs over different
    inputs do not share files.
    """
    key = uuid.uuid5(uuid.NAMESPACE_URL, source.rstrip("/")).hex[:16]
    return f"{work_dir(spark)}/tejado/{job}/{key}"


def share_package(spark: SparkSession) -> None:
    """Send this package to the Python workers, so that jobs run from any folder.

    Done once for each application; a package that was itself imported from a zip file has been sent already.
    """
    package, app = Path(__file__).resolve().parent, spark.sparkContext.applicationId
    if app in _SHARED or not package.is_dir():
        return
    path = os.path.join(tempfile.mkdtemp(prefix="tejado-package-"), f"{package.name}.zip")
    with zipfile.ZipFile(path, "w") as packed:
        for file in sorted(package.rglob("*.py")):
            packed.write(file, file.relative_to(package.parent))
    spark.sparkContext.addPyFile(path)
    _SHARED.add(app)
