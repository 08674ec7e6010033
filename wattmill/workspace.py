"""Folders for intermediate results, inside the shared folder that ``spark.checkpoint.dir`` names.

Multi-pass jobs cut their lineage by writing a table there, so a lost executor costs only its
running tasks, and Spark plans the next pass from the table's real size.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_scratch_folders: ContextVar[list[tuple[SparkSession, str]]] = ContextVar("scratch")


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local (single-process) mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wattmill-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def generate_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the current Spark application's subdirectory."""
    app_id = spark.sparkContext.applicationId
    return (
        f"{get_shared_folder(spark)}/wattmill-{app_id}/{prefix}-{uuid.uuid4().hex[:12]}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back to avoid recomputation."""
    spark = rows.sparkSession
    path = generate_unique_path(spark, "scratch")
    rows.write.mode("errorifexists").parquet(path)
    _scratch_folders.get([]).append((spark, path))
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def discarding_scratch() -> Iterator[None]:
    """On exit, delete only the directories that ``materialize`` created within this context.

    Intended for jobs that write out all their results; a DataFrame that still reads those directories would fail.
    """
    created_dirs: list[tuple[SparkSession, str]] = []
    token = _scratch_folders.set(created_dirs)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for spark, path in created_dirs:
            hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
            hadoop_path.getFileSystem(
                spark._jsparkSession.sessionState().newHadoopConf()
            ).delete(hadoop_path, True)
