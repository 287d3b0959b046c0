"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Falls back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(f"Set {CHECKPOINT_DIR} to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="crewledger-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, under a common parent for the Spark application."""
    app_dir = f"crewledger-{spark.sparkContext.applicationId}"
    return posixpath.join(get_shared_dir(spark), app_dir, f"{label}-{uuid.uuid4().hex}")


def materialize(
    rows: DataFrame, label: str, compression: str | None = None
) -> DataFrame:
    """Write ``rows`` to scratch Parquet files and read them back, so they are computed only once.

    Unlike a cache, the copy survives executor loss, and its size and schema are known to the planner.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)
