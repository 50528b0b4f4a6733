"""Materialize intermediate results on shared storage so that they survive executor loss."""

import atexit
import contextlib
import logging
import shutil
import tempfile
import threading
import uuid
from urllib.parse import urlparse
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from qxbook.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

log = logging.getLogger(__name__)

_init_lock = threading.Lock()
_table_roots: dict[str, str] = {}
_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    In local mode this defaults to a temporary directory that lasts until the process exits. On a
    cluster it must be configured, since one node's local directory is not visible to the others.
    """
    sc = spark.sparkContext
    with _init_lock:
        active_dir = sc.getCheckpointDir()
        folder = (
            spark.conf.get(CHECKPOINT_SETTING, None)
            or active_dir
            or _create_temp_folder(sc.master)
        )
        if active_dir is None or urlparse(folder).path not in active_dir:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_checkpoint_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint root."""
    return f"{get_checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint root that is deleted on process exit."""
    return f"{_get_table_root(spark)}/{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the rows for reuse, preserving their partitioning and order."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame) -> DataFrame:
    """Materialize the rows as a Parquet table that lasts until ``discard`` or process exit.

    Prefer this to ``checkpointed`` in loops: a checkpoint inherits the size estimate of its plan,
    which joins multiply on every iteration, whereas files report their actual size.
    """
    folder = new_scratch_path(rows.sparkSession)
    rows.write.parquet(folder)
    table = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    _table_folders[table] = folder
    return table


def materialize_and_count(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize the rows with ``written``, counting matches of a SQL condition in one pass."""
    observation = Observation()
    table = written(
        rows.observe(observation, F.count_if(F.expr(condition)).alias("rows"))
    )
    return table, observation.get["rows"]


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables returned by ``written``. They must not be read afterwards."""
    for table in tables:
        Folder(table.sparkSession, _table_folders.pop(table)).remove()


def _get_table_root(spark: SparkSession) -> str:
    checkpoint_root = get_checkpoint_root(spark)
    with _init_lock:
        if checkpoint_root not in _table_roots:
            _table_roots[checkpoint_root] = (
                f"{checkpoint_root}/tables-{uuid.uuid4().hex}"
            )
            table_root = Folder(spark, _table_roots[checkpoint_root])
            atexit.register(_remove_at_exit, table_root)
            if table_root.full_path().startswith("file:") and _is_cluster(
                spark.sparkContext.master
            ):
                log.warning(
                    "%s is a local path: every executor must have it mounted",
                    checkpoint_root,
                )
    return _table_roots[checkpoint_root]


def _remove_at_exit(folder: Folder) -> None:
    # The JVM may already have shut down.
    with contextlib.suppress(Py4JError, ConnectionError):
        folder.remove()


def _is_cluster(master: str) -> bool:
    return master.partition("[")[0] != "local"


def _create_temp_folder(master: str) -> str:
    if _is_cluster(master):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="qxbook-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
