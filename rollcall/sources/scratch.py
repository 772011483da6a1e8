"""Intermediate tables, written to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rollcall.sources.files import resolve_hadoop_path

_made_by_this_process: list[str] = []


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rollcall-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's scratch directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_scratch_root(spark)}/rollcall-{app_id}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Compute a DataFrame once, write it as Parquet and read it back.

    This truncates the lineage like a checkpoint, but also enables column pruning and gives joins
    accurate size statistics. Filters on the `partition_by` column benefit from partition pruning.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path, partitionBy=partition_by)
    _made_by_this_process.append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def staged(rows: DataFrame, partition_by: str | None = None) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files on exit so long-running jobs don't leak storage."""
    path = new_scratch_path(rows.sparkSession, "stage")
    try:
        rows.write.parquet(path, partitionBy=partition_by)
        yield rows.sparkSession.read.schema(rows.schema).parquet(path)
    finally:
        file_system, hadoop_path = resolve_hadoop_path(rows.sparkSession, path)
        file_system.delete(hadoop_path, True)


def discard_intermediate_tables(spark: SparkSession) -> None:
    """Delete the tables `materialize` wrote in this process. Call once no result needs them."""
    while _made_by_this_process:
        file_system, hadoop_path = resolve_hadoop_path(
            spark, _made_by_this_process.pop()
        )
        file_system.delete(hadoop_path, True)
