"""Materialize intermediate results in the cluster's shared checkpoint directory.

Results are written as Parquet. This truncates the lineage, survives executor loss, and gives the
planner accurate size statistics, so a result is broadcast only when it really is small.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tallywatch.sources.locations import Location, OwnedFolder

_scoped_folder: ContextVar[str | None] = ContextVar("scoped_folder", default=None)
_application_folders: WeakKeyDictionary = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallywatch-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Location(spark, checkpoint_dir)


def new_workspace(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory that is not cleaned up automatically."""
    return (get_shared_folder(spark) / f"{prefix}-{uuid4().hex}").path


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """Delete results materialized in this block when it ends, rather than at application exit."""
    temp_dir = OwnedFolder(get_shared_folder(spark))
    token = _scoped_folder.set(temp_dir.location.path)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        temp_dir.remove()


def new_intermediate_path(spark: SparkSession) -> str:
    """Return a unique temporary path.

    It is deleted when the enclosing ``temporary_results`` block ends, or at application exit if
    there is no such block.
    """
    parent_dir = _scoped_folder.get() or _application_folders.get(spark.sparkContext)
    if parent_dir is None:
        temp_dir = OwnedFolder(get_shared_folder(spark))
        temp_dir.remove_at_exit()
        parent_dir = _application_folders[spark.sparkContext] = temp_dir.location.path
    return f"{parent_dir}/{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so it is computed only once."""
    path = new_intermediate_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
