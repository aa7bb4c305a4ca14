"""Working directories and checkpoints on storage shared by all executors.

Intermediate results are written to shared storage, never to an executor's local disk, so losing
an executor only costs a retry.
"""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from paystrata.session import overriding

_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")


class NoSharedFolder(RuntimeError):
    """Raised when the session has no shared directory configured."""


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which is the same after a restart."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise NoSharedFolder(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return root.rstrip("/")


def resumable_folder_path(spark: SparkSession, label: str, *arguments: str) -> str:
    """Return a deterministic shared path, so that a rerun with the same arguments can resume."""
    job_id = uuid.uuid5(uuid.NAMESPACE_URL, "\n".join(arguments))
    return f"{shared_root(spark)}/paystrata/{label}-{job_id.hex}"


def unique_folder_path(spark: SparkSession, label: str) -> str:
    """Return a new, unique path in the shared directory."""
    return f"{_scratch_root(spark)}/paystrata/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and return a DataFrame backed by a reliable checkpoint."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(_scratch_root(spark))
    return rows.checkpoint()


def materialize_clustered(rows: DataFrame, key: str) -> DataFrame:
    """Checkpoint ``rows`` partitioned and sorted by ``key``, so joins on it skip both steps."""
    # A checkpoint only preserves partitioning and sort order when adaptive execution is disabled.
    with overriding(rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return materialize(rows.repartition(key).sortWithinPartitions(key))


def materialize_as_parquet(rows: DataFrame, label: str) -> DataFrame:
    """Compute ``rows`` once and return a DataFrame backed by a Parquet table.

    Unlike a checkpoint, Parquet supports column pruning and gives the optimizer an accurate size.
    """
    path = unique_folder_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _scratch_root(spark: SparkSession) -> str:
    """Return the shared root for temporary data, falling back to the warehouse in local mode."""
    is_unset = not spark.conf.get("spark.checkpoint.dir", None)
    if is_unset and _LOCAL_MASTER_PATTERN.fullmatch(spark.sparkContext.master):
        return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return shared_root(spark)
