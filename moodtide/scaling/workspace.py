"""Scratch space in the cluster's shared checkpoint directory, where results survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark import StorageLevel
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from moodtide.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_VERIFIED_FOLDERS: set[str] = set()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without; it gets a temporary one.

    On a cluster, a folder on the machines' own disks is refused.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="moodtide-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    elif not sc.master.startswith("local") and checkpoint_dir not in _VERIFIED_FOLDERS:
        if not _is_shared_storage(spark, checkpoint_dir):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_KEY} is {checkpoint_dir}, which the machines of the cluster do not share"
            )
        _VERIFIED_FOLDERS.add(checkpoint_dir)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame to a reliable checkpoint so later actions and retries do not recompute it."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame and unpersist it on exit. Lost cache blocks are recomputed."""
    rows.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield rows
    finally:
        rows.unpersist()


def _is_shared_storage(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is shared across the cluster.

    A local path may be a network mount, so check whether files written there by the executors can be read back.
    """
    if (
        urlparse(path).scheme or urlparse(files.qualify_path(spark, path)).scheme
    ) != "file":
        return True
    probe_path = f"{path}/probe-{uuid.uuid4().hex}"
    n_tasks = spark.sparkContext.defaultParallelism
    try:
        spark.range(n_tasks, numPartitions=n_tasks).write.csv(probe_path)
        return spark.read.text(probe_path).count() == n_tasks
    except (PySparkException, Py4JJavaError):
        return False
