"""Session helpers: folders that all machines of the cluster share."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# The folders written by `stored` inside the current `stored_result`, if any.
_on_the_way: ContextVar[list[str] | None] = ContextVar("on_the_way", default=None)


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint folder.

    The location comes from ``spark.checkpoint.dir`` (or the context's
    checkpoint folder); jobs write their side tables and stream checkpoints
    there so that executors on any machine can read them back.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return "/".join([base.rstrip("/"), "cardlens", *parts])


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of the job ``name``."""
    return shared_dir(spark, name, uuid.uuid4().hex)


def output_dir(spark: SparkSession, name: str, tables_dir: str) -> str:
    """The folder of the job ``name`` over the tables of ``tables_dir``: a rerun replaces what it holds."""
    return shared_dir(spark, "tables", re.sub(r"\W+", "_", tables_dir).strip("_"), name)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Cut lineage by writing ``df`` to the shared checkpoint folder."""
    return df.checkpoint(eager=True)


@contextmanager
def changed_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Session settings with other ``values`` for a while."""
    usual = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in usual.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shuffles_freed(spark: SparkSession) -> AbstractContextManager[None]:
    """For writing a table or getting a result: the files of its shuffles go as soon as that is done.

    Otherwise they stay on disk until the driver happens to collect garbage, often to the end of the job.
    """
    return changed_settings(spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"})


def stored(df: DataFrame, name: str, file_rows: int = 0) -> DataFrame:
    """Write ``df`` once to a fresh shared folder, in files of at most ``file_rows`` rows if given, and read it back.

    Unlike a checkpoint this runs the plan a single time, which matters after
    an expensive step; a lost executor costs only a new read of the table.
    """
    path = run_dir(df.sparkSession, name)
    if (made := _on_the_way.get()) is not None:
        made.append(path)
    with shuffles_freed(df.sparkSession):
        df.write.option("maxRecordsPerFile", file_rows).option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_result(build: Callable[[], DataFrame], name: str, file_rows: int = 0) -> DataFrame:
    """``stored(build(), name, file_rows)``, without the tables that ``build`` itself stored on the way.

    Nothing but the returned rows may need those tables.
    """
    made: list[str] = []
    outer = _on_the_way.set(made)
    try:
        rows = build()
    finally:
        _on_the_way.reset(outer)
    result = stored(rows, name, file_rows)
    spark = result.sparkSession
    for path in made:
        store, place = _located(spark, path)
        store.delete(place, True)
    return result


def _located(spark: SparkSession, path: str) -> tuple:
    """The store that holds ``path``, and the path as that store takes it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in whatever store it names."""
    store, place = _located(spark, path)
    return store.exists(place)
