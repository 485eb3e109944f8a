"""Reading the input tables of a data folder, and the shared folder for intermediate results."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` lazily; filters and projections reach the scan."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def table_files(data_dir: str, name: str) -> str:
    """The files of ``<data_dir>/<name>.parquet`` as a stream's path, whether the table is one file or a folder of files.

    As a pattern it names either; a stream takes a plain path for a folder, and a folder's own files only.
    """
    return os.path.join(data_dir, f"{{{name}}}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Intermediate tables are written there, so a lost executor never loses them.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return path


def new_run_dir(spark: SparkSession, root: str | None = None, prefix: str = "run") -> str:
    """A fresh folder name for this run's written intermediates, under ``root`` or the shared folder."""
    base = root or shared_dir(spark)
    return f"{base.rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if there is none yet; any other failure to read is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def together(*actions: Callable[[], Any]) -> list:
    """Run independent Spark actions at the same time and return their results in order.

    Each small write or count leaves most of a cluster idle; side by side they fill it.
    """
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        return [done.result() for done in [pool.submit(action) for action in actions]]


def pin(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet and read it back, cutting its lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
