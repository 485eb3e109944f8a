"""The history of every figure through all releases, kept up as their files land.

Each release repeats all figures, so the history stores a value once for each unbroken run of releases that show
it, from the release where the run begins to the one where it no longer holds.  The latest runs are open: a
further release with the same value changes nothing, and years without news aren't written again.

Files may land in any order.  A release that lands between two others first cuts every run that passed over it, and
what its files show is then added.  Runs that touch are joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark import presets
from tidemark.operators import sheets as sh
from tidemark.plans.years import YearlyTable
from tidemark.sources import workbooks as wb
from tidemark.sources.tables import pin, read_if_present
from tidemark.streaming.workbooks import FILES_SCHEMA

FIGURE = ("ntd_id", "mode_code", "tos_code", "measure", "year", "month", "value")
FIGURE_SCHEMA = "ntd_id long, mode_code string, tos_code string, measure string, year int, month int, value double"
#: Sorts after every release name; stands for the end of a run that still holds.
OPEN = "\U0010ffff"


def figures(sheet_rows: DataFrame, sheets: Sequence[str]) -> DataFrame:
    """The distinct non-null values of each release's sheets, as ``FIGURE`` and ``release``."""
    wide = sh.service_rows(sheet_rows, sheets)
    long = sh.unpivot_months(wide, keep=["file_path", "sheet", "mode_code", "tos_code"]).where("value is not null")
    whole = {"ntd_id": "long", "year": "int", "month": "int"}
    columns = [F.col("sheet").alias("measure") if c == "measure" else F.col(c).cast(whole[c]) if c in whole else F.col(c) for c in FIGURE]
    return long.select(*columns, wb.release_of(F.col("file_path")).alias("release")).distinct()


def _next(releases: Sequence[str]) -> Column:
    """A map from each release to the next one."""
    pairs = zip(releases, [*releases[1:], OPEN])
    return F.create_map(*[F.lit(text) for pair in pairs for text in pair])


def update_runs(runs: DataFrame, shown: DataFrame, known: Sequence[str], new: Sequence[str]) -> DataFrame:
    """The runs after more files have been read.

    ``runs`` has ``FIGURE``, ``first_release`` and ``until``, over the releases ``known`` so far.  ``shown`` says which
    figures the files show for which ``release``; ``new`` are the releases that had no file before.
    """
    releases = sorted({*known, *new})
    after = _next(releases)
    inside = F.filter(F.array(*[F.lit(r) for r in sorted(new)]).cast("array<string>"), lambda r: (r > F.col("first_release")) & (r < F.col("until")))
    pieces = F.arrays_zip(
        F.concat(F.array("first_release"), F.transform(inside, lambda r: F.element_at(after, r))).alias("first_release"),
        F.concat(inside, F.array("until")).alias("until"),
    )
    kept = runs.withColumn("inside", inside).select(*FIGURE, F.inline(pieces)).where("first_release < until")
    added = shown.select(*FIGURE, F.col("release").alias("first_release"), F.element_at(after, F.col("release")).alias("until"))
    # a run starts where nothing before it reaches; all that follows up to the next start belongs to it
    of_figure = Window.partitionBy(*FIGURE).orderBy("first_release", "until")
    reached = F.max("until").over(of_figure.rowsBetween(Window.unboundedPreceding, -1))
    starts = kept.unionByName(added).withColumn("starts", F.when(reached >= F.col("first_release"), 0).otherwise(1))
    numbered = starts.withColumn("run", F.sum("starts").over(of_figure.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*FIGURE, "run").agg(F.min("first_release").alias("first_release"), F.max("until").alias("until")).drop("run")


class ReleaseHistory:
    """The stored history and the step that each batch of landed files takes."""

    def __init__(self, spark: SparkSession, state_dir: str, sheets: Sequence[str] = presets.SHEETS):
        self.spark, self.state, self.sheets = spark, state_dir.rstrip("/"), list(sheets)
        self.runs = YearlyTable(spark, f"{self.state}/history", f"{FIGURE_SCHEMA}, first_release string, until string")

    def releases(self, before_batch: int | None = None) -> list[str]:
        """Names of the releases that have a readable file, in order."""
        files = read_if_present(self.spark, f"{self.state}/files")
        if files is None:
            return []
        files = files.where("readable") if before_batch is None else files.where("readable").where(F.col("batch_id") < before_batch)
        return sorted(r.release for r in files.select("release").distinct().collect())

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Read the files not seen before and bring the history up to date; a repeated batch gives the same."""
        files = batch.dropDuplicates(["path"])
        seen = read_if_present(self.spark, f"{self.state}/files")
        if seen is not None:
            files = files.join(seen.where(F.col("batch_id") < batch_id).select("path"), "path", "left_anti")
        found = pin(wb.read_workbooks(files, self.sheets), f"{self.state}/decoded/batch_id={batch_id}")
        unreadable = wb.problems_of(found).where("problem = 'unreadable'").select("path", F.lit(False).alias("readable"))
        record = files.select("path", wb.release_of(F.col("path")).alias("release")).join(unreadable, "path", "left")
        new_files = pin(record.withColumn("readable", F.coalesce("readable", F.lit(True))), f"{self.state}/files/batch_id={batch_id}")
        known = self.releases(batch_id)
        landed = [r.release for r in new_files.where("readable").select("release").distinct().collect()]
        if landed:
            shown = figures(wb.sheet_rows_of(found), self.sheets)
            runs = update_runs(self.runs.read(batch_id), shown, known, [r for r in landed if r not in known])
            self.runs.write(runs, batch_id, f"{self.state}/work")

    def history(self) -> DataFrame:
        """Each value of a figure with the first and last release of an unbroken run that shows it."""
        releases = self.releases()
        before = F.create_map(*[F.lit(text) for pair in zip([*releases[1:], OPEN], releases) for text in pair]) if releases else F.lit(None)
        last = F.element_at(before, F.col("until")) if releases else F.lit(None).cast("string")
        return self.runs.read().select(*FIGURE, "first_release", last.alias("last_release"))


def release_history(spark: SparkSession, landing_dir: str, state_dir: str, file_glob: str = "*.parquet", files_per_trigger: int | None = None) -> ReleaseHistory:
    """Read all files of the landing table that have landed since the last call, and return the history.

    ``files_per_trigger`` bounds how many of the table's files a batch takes; the result doesn't depend on it.
    """
    history = ReleaseHistory(spark, state_dir)
    reader = spark.readStream.schema(FILES_SCHEMA).option("pathGlobFilter", file_glob)
    reader = reader.option("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else reader
    writer = reader.parquet(landing_dir).writeStream.foreachBatch(history.process_batch)
    writer.option("checkpointLocation", f"{history.state}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    return history
