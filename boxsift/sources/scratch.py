"""Checkpoints and scratch tables on shared storage, which truncate lineage so results survive executor loss."""

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from boxsift.sources.storage import Storage, escape_glob, qualify_path

CHECKPOINT_CONF_KEY = "spark.checkpoint.dir"

_SETUP_LOCK = threading.Lock()
_TEMPORARY_TABLES: ContextVar[list[str]] = ContextVar("temporary_tables")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a session on one machine may leave it unset."""
    context = spark.sparkContext
    with _SETUP_LOCK:
        folder = spark.conf.get(CHECKPOINT_CONF_KEY, None) or context.getCheckpointDir()
        if not folder:
            if not re.fullmatch(r"local(\[.*\])?", context.master):
                raise RuntimeError(
                    f"Set {CHECKPOINT_CONF_KEY} to a folder that every executor can reach."
                )
            folder = tempfile.mkdtemp(prefix="boxsift-")
        if not context.getCheckpointDir():
            context.setCheckpointDir(folder)
    return folder


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return qualify_path(
        spark, f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


def eager_checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, preserving its partitioning and the row order within each partition."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def write_and_reload(df: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and return a scan of that table."""
    df.write.partitionBy(*partition_by).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(folder))


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so that it is computed only once.

    Unlike ``eager_checkpoint``, this gives Spark accurate size statistics: a join broadcasts the table if it is
    below ``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise.
    """
    folder = new_scratch_folder(df.sparkSession, "table")
    _TEMPORARY_TABLES.get([]).append(folder)
    return write_and_reload(df, folder, *partition_by)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete the scratch tables that ``materialize`` created in this context on exit, even after an error."""
    table_folders: list[str] = []
    token = _TEMPORARY_TABLES.set(table_folders)
    try:
        yield
    finally:
        _TEMPORARY_TABLES.reset(token)
        storage = Storage()
        for client, path in map(storage.locate, filter(storage.exists, table_folders)):
            client.delete_dir(path)


def stored_alone[**P](compute: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate ``compute`` to materialize its result and delete its intermediate scratch tables."""

    @wraps(compute)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        outer_table_folders = _TEMPORARY_TABLES.get([])
        with temporary_tables():
            result = compute(*args, **kwargs)
            folder = new_scratch_folder(result.sparkSession, "table")
            outer_table_folders.append(folder)
            return write_and_reload(result, folder)

    return wrapper
