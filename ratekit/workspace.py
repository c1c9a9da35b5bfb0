"""Shared storage for the tables a job writes.

Jobs write intermediate and final tables (split parts, effect tables, reports)
as Parquet into a workspace folder. Writing cuts the lineage, so a lost
executor costs a re-read instead of a recomputation of every earlier stage,
and later stages get column pruning and exact size statistics.

The folder lives under the session's ``spark.checkpoint.dir``, which on a
cluster must name shared storage. Only a local session without that setting
gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a new temporary folder, which is
    also registered as the checkpoint directory. A cluster session without it
    is an error: a machine-local folder would not survive a lost executor.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder on shared storage")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ratekit-"))
    return sc.getCheckpointDir()


class Workspace:
    """A folder of Parquet tables written by one run of a job."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def create(cls, spark: SparkSession, name: str = "run") -> "Workspace":
        """A fresh folder under the shared directory, unique to this run."""
        return cls(spark, f"{shared_dir(spark)}/ratekit/{name}-{uuid.uuid4().hex[:12]}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, df: DataFrame, name: str, mode: str = "errorifexists",
              partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as a new table ``name`` and return the table read back.

        Tables are never overwritten: every run writes to names of its own.
        """
        writer = df.write.mode(mode).option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def sub(self, name: str) -> "Workspace":
        """A child workspace, for a nested job writing its own tables."""
        return Workspace(self.spark, self.path(name))
