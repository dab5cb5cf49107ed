"""Scratch storage that survives executor loss.

Intermediate results are written as Parquet under the shared directory set by `spark.checkpoint.dir`. Materialising
a table truncates its lineage, allows column pruning and gives the optimiser accurate size statistics, so a later join
broadcasts it only if it really is small.

Each application uses its own uniquely named directory and never deletes anything outside it.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from grantmill.sources import files

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_app_folders: dict[tuple[str, str], str] = {}
_app_folders_lock = threading.Lock()
_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to the temp directory only in local mode."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def _get_or_create_app_folder(spark: SparkSession) -> str:
    checkpoint_dir = get_checkpoint_dir(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    with _app_folders_lock:
        if cache_key not in _app_folders:
            app_dir = f"{checkpoint_dir}/grantmill-{uuid.uuid4().hex}"
            fs, hadoop_path = files.resolve_hadoop_path(spark, app_dir)
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
            _app_folders[cache_key] = app_dir
        return _app_folders[cache_key]


def new_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path. Data written there is retained until the application exits."""
    return f"{_get_or_create_app_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialised inside the block on exit, so they do not accumulate in a long-running job."""
    scope_dir = new_path(spark, "step")
    fs, hadoop_path = files.resolve_hadoop_path(spark, scope_dir)
    fs.mkdirs(hadoop_path)
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch storage and read them back, so they are computed only once."""
    spark = rows.sparkSession
    path = (
        f"{_scope.get() or _get_or_create_app_folder(spark)}/table-{uuid.uuid4().hex}"
    )
    rows.write.options(**files.NO_SUCCESS_FILE).parquet(path)
    table = spark.read.schema(rows.schema).parquet(path)
    _table_folders[table] = path
    return table


def materialize_and_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialise `rows` and count those matching `condition` (all rows by default) in the same pass."""
    observation = Observation()
    count_expr = F.count("*") if condition is None else F.count_if(condition)
    return (
        materialize(rows.observe(observation, count_expr.alias("rows"))),
        observation.get["rows"],
    )


def discard(table: DataFrame) -> None:
    """Delete the files backing a table returned by `materialize`, such as the previous iteration's result.

    The table must not be read afterwards. This is a no-op for any other DataFrame.
    """
    if path := _table_folders.pop(table, None):
        fs, hadoop_path = files.resolve_hadoop_path(table.sparkSession, path)
        fs.delete(hadoop_path, True)
