"""Intermediate results, stored in the shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from nightledger.sources.files import Folder

_LOCAL_MASTER = re.compile(r"local(\[.*\])?")


def get_shared_folder(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``.

    A session on a single machine falls back to a temporary folder; a cluster must name one.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not _LOCAL_MASTER.fullmatch(sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="nightledger-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` eagerly to compute it once and truncate its lineage."""
    spark = df.sparkSession
    get_shared_folder(spark)
    checkpointed_df = df.checkpoint()
    plan = checkpointed_df._jdf.queryExecution().logical()
    if plan.stats().sizeInBytes() < 2**63:
        return checkpointed_df
    # A checkpoint inherits its plan's size estimate, and joins multiply estimates. In a loop the
    # number of digits would double every iteration until planning stalls, so drop the estimate.
    jdf_without_stats = spark._jsparkSession.internalCreateDataFrame(
        plan.rdd(), plan.schema(), False
    )
    return DataFrame(jdf_without_stats, spark)


@dataclass(frozen=True)
class Scratch:
    """A staging directory for a job's temporary Parquet tables."""

    spark: SparkSession
    path: str

    def stage(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Write ``df`` to Parquet and read it back.

        This costs more than :func:`materialize`, but enables column and partition pruning. It
        also gives the planner accurate size statistics, so it avoids shuffling a large table
        that is joined to a result that turned out to be small.
        """
        path = f"{self.path}/{uuid.uuid4().hex}"
        df.write.parquet(path, partitionBy=partition_by, compression="zstd")
        return self.spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Scratch]:
    """Yield a new :class:`Scratch` in the shared directory and delete it on exit."""
    with Folder.temporary(spark, get_shared_folder(spark)) as path:
        yield Scratch(spark, path)
