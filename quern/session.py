"""Session helpers: where jobs may write intermediate and output data.

Every job that writes files writes under the session's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster must be a shared file system that
all executors and the driver can reach.  Only a local-mode session without that
setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, configuring it if needed.

    The folder comes from ``SparkContext.getCheckpointDir()`` or the
    ``spark.checkpoint.dir`` setting.  A local-mode session that has neither gets
    a fresh temporary folder; a cluster session must name one explicitly.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="quern-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder path for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/{job}/{uuid.uuid4().hex}"
