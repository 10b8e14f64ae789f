"""Helpers for persisting intermediate results to shared storage so they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tidemill.sources.filesystem import Folder, temporary_subfolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

T = TypeVar("T")

_setup_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Where the setting is absent, only a local session falls back to a temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        current_dir = sc.getCheckpointDir()
        root = configured_dir or current_dir or _get_temporary_folder(sc.master)
        if not (
            current_dir and f"{current_dir}/".startswith(f"{Folder(spark, root).uri}/")
        ):
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir()


def _get_temporary_folder(master: str) -> str:
    if master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    folder = tempfile.mkdtemp(prefix="tidemill-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return Path(folder).as_uri()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for jobs with no explicit output path."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly evaluate ``df`` and truncate its lineage with a reliable checkpoint."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stash(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Like :func:`materialize`, but writes Parquet, which is smaller and allows column pruning."""
    spark = df.sparkSession
    path = f"{folder or get_shared_folder(spark)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def working_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary folder in shared storage for a job's intermediate data; delete it on exit."""
    with temporary_subfolder(Folder(spark, get_shared_folder(spark))) as folder:
        yield folder


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
