"""Intermediate results in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.sources.tables import new_run_dir, pin

#: Shuffle files go with the job that wrote them, and Arrow batches stay small, since texts can be long.
SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true", "spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a new folder under ``spark.checkpoint.dir`` and read it back.

    Later steps then read the written rows, whichever executors have been lost.  The shuffle files
    behind the write go when it ends, so a job of several steps needs the disk of its largest one.
    """
    spark = df.sparkSession
    before = {key: spark.conf.get(key, None) for key in SETTINGS}
    try:
        for key, value in SETTINGS.items():
            spark.conf.set(key, value)
        return pin(df, new_run_dir(spark, prefix=name))
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
