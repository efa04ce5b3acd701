"""Working storage that outlives any executor: the shared folder in ``spark.checkpoint.dir``."""

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from bindery.sources.filesystem import delete_on_exit, literal_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Falls back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = _local_temp_folder()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def _local_temp_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="bindery-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, preserving its partitioning."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def with_row_key(df: DataFrame, key_column: str) -> DataFrame:
    """Add a unique row id column, checkpointed so that the ids are stable across task retries."""
    return checkpoint(df.withColumn(key_column, monotonically_increasing_id()))


def store(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Write ``df`` as Parquet and read it back. The path must not already exist."""
    df.write.parquet(
        path, mode="errorifexists", partitionBy=partition_by, compression=compression
    )
    return df.sparkSession.read.schema(df.schema).parquet(literal_path(path))


def working_copy(
    df: DataFrame, prefix: str, partition_by: str | None = None
) -> DataFrame:
    """Materialize ``df`` as Parquet in a new scratch directory that is deleted on application exit.

    Unlike a checkpoint, the copy supports column and partition pruning.
    """
    scratch_dir = scratch_folder(df.sparkSession, prefix)
    materialized_df = store(df, scratch_dir, partition_by)
    delete_on_exit(df.sparkSession, scratch_dir)
    return materialized_df
