"""Where jobs write intermediate and output tables.

Jobs that materialise data (warehouse loads, checkpoints of iterative work,
stream checkpoints) write under the shared folder named by the session's
``spark.checkpoint.dir``, which on a cluster is storage every executor sees.
When the session names no such folder, a new one under the warehouse folder
(``spark.sql.warehouse.dir``), which is shared as well, takes its place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set to a new folder if unset."""
    root = spark.conf.get(_CONF_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints-{uuid.uuid4().hex[:12]}"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique path under the checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe unique table name."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
