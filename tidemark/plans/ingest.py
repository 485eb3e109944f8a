"""Landed workbook files to the stored star schema, as one batch job.

Unreadable files are set aside and byte-identical copies dropped, so a file landed twice is counted once.
The month sheets of the other files are decoded once into a written table.  From there the job is the
sheet-rows job: headers validated, long tables staged, star keyed, checked and stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import presets
from tidemark.functions.text import is_number, ustrip
from tidemark.operators import sheets as sh
from tidemark.operators.merge import merge_measures
from tidemark.plans import warehouse
from tidemark.sources import workbooks as wb
from tidemark.sources.tables import new_run_dir, pin


def decode_once(files: DataFrame, run_dir: str, sheets: Sequence[str] = presets.SHEETS) -> tuple[DataFrame, DataFrame]:
    """Sheet rows and problems of the files, each distinct content decoded once; both are written under ``run_dir``.

    A problem is reported for every path at which the content landed.
    """
    copies = pin(wb.duplicate_workbooks(files).where("path != keep_path").select("path", "keep_path"), f"{run_dir}/copies")
    found = pin(wb.read_workbooks(files.join(copies, "path", "left_anti"), sheets), f"{run_dir}/decoded")
    problems = wb.problems_of(found)
    elsewhere = copies.join(problems.withColumnRenamed("path", "keep_path"), "keep_path").select(problems.columns)
    return wb.sheet_rows_of(found), pin(problems.union(elsewhere), f"{run_dir}/quarantine")


def workbook_to_warehouse(
    spark: SparkSession,
    files: DataFrame,
    database: str = "tidemark",
    root: str | None = None,
    sheets: Sequence[str] = presets.SHEETS,
    run_dir: str | None = None,
) -> DataFrame:
    """Landed files -> stored star; returns the fact rows of the load.

    Unreadable files are reported in ``<run_dir>/quarantine`` and the rest are loaded.  When one of those
    lacks a sheet, the fact rows are still computed and returned, but none of the seven tables is stored.
    """
    run_dir = run_dir or new_run_dir(spark, prefix="files")
    rows, quarantine = decode_once(files, run_dir, sheets)
    complete = quarantine.where("problem = 'missing sheet'").isEmpty()
    return warehouse.sheets_to_warehouse(
        spark, rows, database=database, root=root, sheets=sheets, publish_tables=complete, run_dir=run_dir
    )


def listing_to_warehouse(spark: SparkSession, links: DataFrame, fetched: DataFrame, **load) -> DataFrame:
    """Newest workbook link of each listing -> downloaded files -> stored star; returns the fact rows.

    ``links`` has ``file_url``, ``fetched`` the ``url`` and ``content`` of downloads, where copies are alike.
    Each URL's body is stored once, with an ``error`` where there is none; from then on the job reads the
    stored bodies.  Options are those of :func:`workbook_to_warehouse`.
    """
    run_dir = load.pop("run_dir", None) or new_run_dir(spark, prefix="listing")
    urls = links.select(F.col("file_url").alias("url")).where("url is not null").distinct()
    found = urls.join(fetched.dropDuplicates(["url"]), "url", "left")
    bodies = pin(found.withColumn("error", F.when(F.col("content").isNull(), "not fetched")), f"{run_dir}/bodies")
    files = bodies.where("error is null").select(F.col("url").alias("path"), "content")
    return workbook_to_warehouse(spark, files, run_dir=run_dir, **load)


def rows_against_sheets(files: DataFrame, sheet_rows: DataFrame, quarantine_dir: str) -> DataFrame:
    """Decoded service rows of workbooks, each with how many stored rows it has and how many agree.

    ``counterparts`` are the stored rows of the same release, sheet, agency, mode and type of service;
    ``matching`` those that agree in every cell, numbers compared by value.  Stored rows are counted by key
    and digest before the join, so repeated rows never multiply.  Unreadable files go to ``quarantine_dir``.
    """
    pin(wb.workbook_quarantine(files).where("problem = 'unreadable'"), quarantine_dir)
    number = lambda c: F.concat(F.lit("#"), (ustrip(c).try_cast("double") + 0.0).cast("string"))
    alike = F.transform("cells", lambda c: F.when(is_number(c), number(c)).otherwise(F.concat(F.lit("="), c)))
    digest = F.sha2(F.regexp_replace(F.to_json(alike), r"(,null)+\]$", "]"), 256)  # cells missing at the end are null
    keys = {
        "release": wb.release_of(F.col("file_path")),
        "tab": F.col("sheet"),
        "agency": ustrip(sh.cell(sh.NTD_ID_POS)).try_cast("double"),
        "mode": sh.cell(sh.MODE_POS),
        "tos": sh.cell(sh.TOS_POS),
    }

    def keyed(rows: DataFrame) -> DataFrame:
        services = sh.data_rows(rows).where(is_number(sh.cell(sh.NTD_ID_POS)))
        return services.select("*", *[c.alias(k) for k, c in keys.items()], digest.alias("digest"))

    matching = keyed(sheet_rows).groupBy(*keys, "digest").agg(F.count(F.lit(1)).alias("matching"))
    counterparts = matching.groupBy(*keys).agg(F.sum("matching").alias("counterparts"))
    found = merge_measures([keyed(wb.scan_workbooks(files)), counterparts], list(keys))
    found = merge_measures([found, matching], [*keys, "digest"])
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("counterparts", "matching")]
    return found.select("file_path", "sheet", "row_idx", "cells", *counts)
