"""Session setup, shared storage paths, and helpers for running Spark actions."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
OUTPUT_ROOT_KEY = "spark.laytime.output.dir"
MAX_CONCURRENT_ACTIONS = 8


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any other session."""
    builder = SparkSession.builder.appName("laytime").config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder until it exits.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not _is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="laytime-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for the current job's intermediate tables."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique output path for a job with no explicit output directory.

    Models and streaming checkpoints must outlive intermediate tables, so the root is the ``OUTPUT_ROOT_KEY``
    setting, or else a warehouse on shared storage. The fallback is ``outputs`` in the shared directory or,
    in local mode without ``spark.checkpoint.dir``, a temporary directory that is not deleted on exit.
    """
    root = spark.conf.get(OUTPUT_ROOT_KEY, None)
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if root is None and urlsplit(warehouse_dir).scheme not in ("", "file"):
        root = f"{warehouse_dir.rstrip('/')}/laytime"
    if (
        root is None
        and _is_local_mode(spark)
        and spark.conf.get("spark.checkpoint.dir", None) is None
    ):
        root = tempfile.mkdtemp(prefix="laytime-outputs-")
    root = root or f"{get_shared_dir(spark)}/outputs"
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and clean up its shuffle files without waiting for garbage collection."""
    checkpointed_df = materialize(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows, raising ``ValueError`` rather than truncating if there are more than ``limit``."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"Found more than {limit} {description}.")
    return rows


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if ``df`` has too few partitions. Large scans are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def map_concurrently(
    spark: SparkSession, action: Callable[[Any], Any], items: Iterable[Any]
) -> list[Any]:
    """Apply ``action`` to each item in a thread pool so that their Spark jobs run concurrently."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
