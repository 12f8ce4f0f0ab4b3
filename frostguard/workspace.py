"""Where jobs keep their outputs.

Jobs write models, splits and predictions under the shared folder the
cluster names in ``spark.checkpoint.dir``.  Only a local-mode session may run
without it; then a private folder is made once and registered as the
session's checkpoint folder, so lineage cuts and outputs still have a home.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for job outputs, from the session's settings."""
    sc = spark.sparkContext
    configured = sc.getConf().get(_CONF_KEY, None) or spark.conf.get(_CONF_KEY, None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"{_CONF_KEY} is not set: cluster jobs need a shared folder for their outputs"
        )
    local = tempfile.mkdtemp(prefix="frostguard-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/frostguard/{job}/{uuid.uuid4().hex}"
