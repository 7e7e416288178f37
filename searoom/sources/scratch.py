"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from searoom.sources.files import OwnedFolder
from searoom.sources.stored import read_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# The folders created in the innermost active scope, and the folder backing each scratch table.
_SCOPE: ContextVar[list[OwnedFolder] | None] = ContextVar("scratch_scope", default=None)
_FOLDERS: WeakKeyDictionary[DataFrame, OwnedFolder] = WeakKeyDictionary()


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return Path(tempfile.gettempdir()).as_uri()
    raise RuntimeError(
        f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )


def _register_in_scope(folder: OwnedFolder) -> None:
    if (folders := _SCOPE.get()) is not None:
        folders.append(folder)


def _create_folder(spark: SparkSession, purpose: str) -> OwnedFolder:
    folder = OwnedFolder(
        spark, f"{_shared_root(spark)}/searoom-{purpose}-{uuid.uuid4().hex}"
    )
    folder.remove_at_exit()
    _register_in_scope(folder)
    return folder


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder under ``spark.checkpoint.dir`` and return its path.

    It is deleted when the enclosing ``scratch_scope`` exits, or otherwise at application exit.
    Only a local session with no checkpoint directory falls back to the system temp directory.
    """
    return _create_folder(spark, purpose).path


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table and return a DataFrame that reads it.

    Use this before reusing an expensive result. Unlike caching, it truncates the lineage,
    uses no executor memory and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    folder = _create_folder(spark, purpose)
    rows.write.mode("append").parquet(folder.path)
    table = read_table(spark, folder.path, rows.schema)
    _FOLDERS[table] = folder
    return table


def drop_scratch_tables(*tables: DataFrame) -> None:
    """Delete ``materialize`` results that won't be read again, such as a previous iteration's."""
    for table in tables:
        _FOLDERS.pop(table).remove()


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Delete the scratch tables and folders created in a block when it exits.

    Yields a variant of ``materialize`` for results that must outlive the block.
    """
    created_folders, retained_folders = [], []

    def materialize_and_retain(rows: DataFrame, purpose: str) -> DataFrame:
        table = materialize(rows, purpose)
        retained_folders.append(_FOLDERS[table])
        return table

    token = _SCOPE.set(created_folders)
    try:
        yield materialize_and_retain
    finally:
        _SCOPE.reset(token)
        for folder in created_folders:
            if folder in retained_folders:
                _register_in_scope(folder)
            else:
                folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
