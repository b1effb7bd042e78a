"""Intermediate tables in the cluster's shared checkpoint directory.

A staged result survives executor loss, is computed only once, and has size statistics that Spark
uses to decide whether to broadcast it.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from paytally.storage.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_temporary_folders: ContextVar[list[Folder] | None] = ContextVar(
    "temporary_stages", default=None
)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="paytally-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a shared scratch folder that is deleted when the application exits."""
    folder = Folder(
        spark, f"{_get_checkpoint_dir(spark)}/paytally-{label}-{uuid.uuid4().hex}"
    )
    folder.create()
    folder.file_system.deleteOnExit(folder.path)
    return str(folder)


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to Parquet and read it back to truncate its lineage."""
    spark = df.sparkSession
    location = create_scratch_folder(spark, "stage")
    if (staged_folders := _temporary_folders.get()) is not None:
        staged_folders.append(Folder(spark, location))
    df.write.mode("append").parquet(location)
    return spark.read.schema(df.schema).parquet(location)


@contextmanager
def temporary_stages() -> Iterator[None]:
    """On exit, delete everything :func:`stage` wrote within the block or decorated function."""
    staged_folders: list[Folder] = []
    token = _temporary_folders.set(staged_folders)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for folder in staged_folders:
            folder.file_system.cancelDeleteOnExit(folder.path)
            folder.file_system.delete(folder.path, True)
