"""Storage, checkpointing and caching of intermediate results, tolerant of executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from signalbox.session import is_local
from signalbox.sources.files import Folder

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"
PERSISTENT_DIR_CONFIG_KEY = "spark.signalbox.keep.dir"
_MAX_CONCURRENT_JOBS = 6


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder until Python exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or checkpoint_dir
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        shared_dir = _get_temp_dir()
    shared_dir = shared_dir.rstrip("/")
    if not checkpoint_dir or urlsplit(shared_dir).path not in checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def _get_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="signalbox-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def get_output_dir(spark: SparkSession, name: str) -> str:
    """Return the directory for a named query's tables, models and progress.

    Defaults to a new scratch directory. If ``spark.signalbox.keep.dir`` sets a persistent location,
    streams and incremental jobs resume from their previous run.
    """
    base_dir = spark.conf.get(PERSISTENT_DIR_CONFIG_KEY, None)
    return (
        f"{base_dir.rstrip('/')}/{name}" if base_dir else new_scratch_dir(spark, name)
    )


def materialise(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, truncating its lineage."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def scratch_table(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a temporary Parquet table, deleted when the application ends.

    Prefer this to ``materialise`` for results as large as the input: Parquet is far more compact.
    """
    path = new_scratch_dir(df.sparkSession, "rows")
    df.write.parquet(path)
    Folder(df.sparkSession, path).remove_at_exit()
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for reuse within the context. Lost blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], object]]) -> list:
    """Submit independent Spark jobs concurrently and return their results in order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
