"""Successive releases of the same figures: loading each into the stored star, and what each changed.

A release holds the whole history again, yet most years of it are as before.  Rows are compared by hash, so only
counts for each year leave the cluster, and the star's unchanged years aren't written again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import presets
from tidemark.operators import sheets as sh
from tidemark.operators import star
from tidemark.operators.merge import merge_sheets
from tidemark.plans import warehouse
from tidemark.plans.ingest import decode_once
from tidemark.plans.years import row_hashes
from tidemark.sources import workbooks as wb
from tidemark.sources.tables import new_run_dir, pin


def changes_by_year(rows: DataFrame, before: DataFrame | None) -> DataFrame:
    """``year, rows, added, removed``: how the rows of a table differ from those of an earlier one.

    Equal rows pair off one to one, so of three copies against one, two are added.
    """
    counted = rows.select("year", *row_hashes(rows.columns), F.lit(1).alias("now"), F.lit(0).alias("then"))
    if before is not None:
        counted = counted.union(before.select("year", *row_hashes(rows.columns), F.lit(0), F.lit(1)))
    alike = counted.groupBy("year", "hash_a", "hash_b").agg(F.sum("now").alias("now"), F.sum("then").alias("then"))
    more = F.col("now") - F.col("then")
    totals = {"rows": F.col("now"), "added": F.greatest(more, F.lit(0)), "removed": F.greatest(-more, F.lit(0))}
    return alike.groupBy(F.col("year").cast("int").alias("year")).agg(*[F.sum(c).alias(name) for name, c in totals.items()])


def load_changed_years(
    spark: SparkSession,
    files: DataFrame,
    database: str = "tidemark",
    root: str | None = None,
    sheets: Sequence[str] = presets.SHEETS,
    run_dir: str | None = None,
) -> DataFrame:
    """Load releases one after the other; returns what each changed: ``release, year, rows, added, removed``.

    ``files`` are landed workbooks in folders named by release, in any order.  A release with a readable file
    is compared with the one before it and then loaded into the stored star, unless a sheet is missing or a check
    refuses it; the star then stays as it was.  Labels keep their ids from load to load, so a year in which no figure
    changed is left as it is.  Unreadable files are reported in ``<run_dir>/<release>/quarantine``.
    """
    run_dir = run_dir or new_run_dir(spark, prefix="releases")
    files = files.withColumn("release", wb.release_of(F.col("path")))
    before, reports = None, []
    for (release,) in files.select("release").distinct().orderBy("release").collect():
        own_dir = f"{run_dir}/{release or 'unnamed'}"
        rows, quarantine = decode_once(files.where(F.col("release") == release).drop("release"), own_dir, sheets)
        if rows.isEmpty() and quarantine.where("problem = 'missing sheet'").isEmpty():
            continue  # none of its files is readable
        merged = pin(merge_sheets(rows, sheets), f"{own_dir}/merged")
        reports.append(pin(changes_by_year(merged, before).withColumn("release", F.lit(release)), f"{own_dir}/changes"))
        if quarantine.where("problem = 'missing sheet'").isEmpty() and sh.sheet_header_check(rows).isEmpty():
            warehouse.build_star(spark, merged, star.first_rows(rows, sheets[0]), database, root, run_dir=f"{own_dir}/star", keep_ids=True)
        before = merged
    found = spark.createDataFrame([], "release string, year int, rows long, added long, removed long")
    for report in reports:
        found = found.unionByName(report)
    return found
