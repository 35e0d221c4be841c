"""Where jobs put the tables they write for later steps.

Intermediate and result tables go under the cluster's shared checkpoint
folder, named by ``spark.checkpoint.dir``, so that every executor sees them
and they outlive a lost executor.  Each run takes a fresh, uniquely named
folder; nothing here deletes anything.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_ROOT = "gustline"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: a machine-local folder would not be
    visible to the executors of a cluster.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach; "
            "jobs keep their intermediate tables there"
        )
    return folder.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path for the table or stream folder ``name``."""
    return f"{shared_dir(spark)}/{_ROOT}/{name}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder if it has no target yet."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_dir(spark)}/{_ROOT}/rdd-checkpoints")


def stable(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder.

    Later actions read the stored rows instead of recomputing ``df``, and see
    the same rows even where ``df`` draws random numbers.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
