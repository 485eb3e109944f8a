"""Keeping the star current as workbook files land: a file stream over the landing table.

The landing folder is read with ``readStream`` so each newly written landing file is taken once;
its checkpoint records the offsets, so a restart resumes where it stopped.  Every micro-batch:

1. drops paths already recorded (a path seen twice is never decoded again),
2. records the new files (release, size, digest, problems) and writes their decoded month
   sheets, both into folders named by batch id and overwritten, so a replayed batch after a
   failure rewrites exactly its own output,
3. when the batch brings files of the newest release, rebuilds that release's star from the
   recorded sheet rows (copies by content set aside) and points ``current`` at it.  Only readable
   files count: a release of which nothing can be read changes nothing.

A file's release is the folder right before its name (``.../2024-05/file.xlsx`` gives
``2024-05``); releases compare as text, which orders ``YYYY-MM`` names by time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import presets
from tidemark.operators import star
from tidemark.plans import warehouse
from tidemark.sources import workbooks as wb
from tidemark.sources.tables import pin, read_if_present

FILES_SCHEMA = "path string, modification_time timestamp, length long, content binary"


class WorkbookIngest:
    """State folders and the micro-batch step of the incremental load."""

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        database: str = "tidemark",
        sheets: Sequence[str] = presets.SHEETS,
    ):
        self.spark = spark
        self.state = state_dir.rstrip("/")
        self.database = database
        self.sheets = list(sheets)

    @property
    def files_dir(self) -> str:
        return f"{self.state}/files"

    @property
    def rows_dir(self) -> str:
        return f"{self.state}/sheet_rows"

    @property
    def current_dir(self) -> str:
        return f"{self.state}/current"

    def _recorded(self, path: str, before_batch: int | None = None) -> DataFrame | None:
        df = read_if_present(self.spark, path)
        return df if df is None or before_batch is None else df.where(F.col("batch_id") < before_batch)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        files = batch.dropDuplicates(["path"])
        seen = self._recorded(self.files_dir, batch_id)
        if seen is not None:
            files = files.join(seen.select("path"), "path", "left_anti")
        found = pin(wb.read_workbooks(files, self.sheets), f"{self.state}/decoded/batch_id={batch_id}")
        problems = wb.problems_of(found).groupBy("path").agg(
            F.count_if(F.col("problem") == "missing sheet").alias("bad"),
            F.bool_or(F.col("problem") == "unreadable").alias("unreadable"),
        )
        record = (
            files.select(
                "path",
                wb.release_of(F.col("path")).alias("release"),
                F.length("content").cast("long").alias("length"),
                F.sha2("content", 256).alias("digest"),
            )
            .join(problems, "path", "left")
            .withColumns({"bad": F.coalesce("bad", F.lit(0)), "readable": ~F.coalesce("unreadable", F.lit(False))})
            .drop("unreadable")
        )
        new_files = pin(record, f"{self.files_dir}/batch_id={batch_id}")
        if new_files.isEmpty():
            return
        rows = wb.sheet_rows_of(found).withColumn("release", wb.release_of(F.col("file_path")))
        rows.write.mode("overwrite").parquet(f"{self.rows_dir}/batch_id={batch_id}")

        newest = self._recorded(self.files_dir).where("readable").agg(F.max("release")).first()[0]
        if newest is not None and not new_files.where(F.col("readable") & (F.col("release") == newest)).isEmpty():
            self.rebuild(newest, batch_id)

    def rebuild(self, release: str, batch_id: int) -> None:
        """Load one release's star from the recorded rows; publish only when no readable file lacks a sheet."""
        files = self._recorded(self.files_dir).where(F.col("release") == release)
        keep = files.groupBy("length", "digest").agg(F.min("path").alias("file_path")).select("file_path")
        rows = (
            self._recorded(self.rows_dir)
            .where(F.col("release") == release)
            .join(keep, "file_path", "left_semi")
            .select("file_path", "sheet", "row_idx", "cells")
        )
        all_good = files.where(F.col("bad") > 0).limit(1).count() == 0
        run_dir = f"{self.state}/loads/release={release}/batch_id={batch_id}"
        warehouse.sheets_to_warehouse(
            self.spark, rows, database=self.database, sheets=self.sheets, publish_tables=all_good, run_dir=run_dir
        )
        current = self.spark.createDataFrame(
            [(release, f"{run_dir}/star/{star.FACT_TABLE}", all_good, batch_id)],
            "release string, fact_path string, published boolean, batch_id long",
        )
        current.coalesce(1).write.mode("overwrite").parquet(self.current_dir)

    def current_fact(self) -> DataFrame:
        """Fact rows of the newest loaded release; none if no readable file has landed yet."""
        current = read_if_present(self.spark, self.current_dir)
        if current is None:
            return self.spark.createDataFrame([], star.FACT_SCHEMA)
        return self.spark.read.parquet(current.first()["fact_path"]).select(*star.FACT_COLUMNS)


def incremental_workbook_ingest(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str,
    file_glob: str = "*.parquet",
    database: str = "tidemark",
    files_per_trigger: int | None = None,
):
    """Start the stream over the landing table's files; returns ``(query, ingest)``.

    With ``files_per_trigger`` unset the query runs as ``availableNow``: it takes everything
    landed so far, in as many batches as needed, and stops.
    """
    ingest = WorkbookIngest(spark, state_dir, database)
    reader = spark.readStream.schema(FILES_SCHEMA).option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    writer = (
        reader.parquet(landing_dir)
        .writeStream.foreachBatch(ingest.process_batch)
        .option("checkpointLocation", f"{ingest.state}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if not files_per_trigger else writer
    return writer.start(), ingest
