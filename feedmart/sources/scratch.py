"""Checkpoints and scratch folders on shared storage, so results survive executor loss."""

import re
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from feedmart.sources.folders import NewFolder

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave that unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedmart-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder under the checkpoint folder that is deleted on application exit."""
    folder = NewFolder(spark, f"{get_checkpoint_folder(spark)}/feedmart-{uuid4().hex}")
    folder.remove_at_exit()
    return folder.uri


def checkpoint_eagerly(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint folder and truncate its lineage."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_folder(spark))
    return df.checkpoint()
