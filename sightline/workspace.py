"""Staging of intermediate tables in the shared folder configured by ``spark.checkpoint.dir``."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from sightline.sources import files

_run_folders: dict[tuple[str, str], str] = {}
_lock = threading.Lock()
_scoped_folder: ContextVar[str | None] = ContextVar("scoped_folder", default=None)


def get_run_folder(spark: SparkSession) -> str:
    """Return this application's temporary folder, which is created on first use and deleted when the application ends."""
    with _lock:
        shared_folder = _get_shared_folder(spark)
        key = (spark.sparkContext.applicationId, shared_folder)
        if key not in _run_folders:
            _run_folders[key] = files.TemporaryFolder(spark, shared_folder).path
        return _run_folders[key]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path inside the application's temporary folder."""
    return f"{_scoped_folder.get() or get_run_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables staged inside the block on exit, so they don't accumulate in a long-running stream."""
    with files.TemporaryFolder(spark, get_run_folder(spark)) as folder:
        token = _scoped_folder.set(folder.path)
        try:
            yield
        finally:
            _scoped_folder.reset(token)


def stage(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame and return it as a Parquet scan.

    The result survives executor loss, has no lineage, supports column pruning, and has a
    known size, which broadcast decisions depend on.
    """
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, which MLlib also uses. It must be configured unless the session is local."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder and not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    folder = folder or _get_local_folder().name
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


@cache
def _get_local_folder() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary folder that is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="sightline-", ignore_cleanup_errors=True)
