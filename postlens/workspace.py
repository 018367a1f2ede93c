"""Where jobs keep intermediate tables.

Intermediate and staged tables go under the shared folder the cluster names
in ``spark.checkpoint.dir``, never a machine-local temporary folder.  Only
when the session has none (a local test session) is a fresh temporary folder
created and registered as the checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up when missing."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        configured = tempfile.mkdtemp(prefix="postlens-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path for an intermediate table named ``name`` in the shared folder."""
    return os.path.join(shared_dir(spark), name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new table in the shared folder and read back, so that
    later steps neither recompute it nor depend on one executor.  Spark also knows
    the size of such a table."""
    path = scratch_path(df.sparkSession, f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
