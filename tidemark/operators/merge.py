"""Merging the measures of several sheets into one row per service-month.

:func:`merge_measures` joins long tables of any origin.  :func:`merge_sheets` gives the same rows for the
month sheets of releases, but joins services instead of service-months: a row with twenty years of months is
shuffled once, with its values as numbers; months are expanded after the last join.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark import presets
from tidemark.functions.text import to_measure
from tidemark.operators import sheets as sh


def merge_measures(tables: Sequence[DataFrame], keys: Sequence[str] = presets.KEY_COLUMNS) -> DataFrame:
    """Left-join tables in order on all keys, a null key equal to a null key.

    The first table decides which rows exist; a row matching k rows of a later table becomes k
    rows, so repeated keys multiply.  Unmatched measures are null.  Each join keeps the left
    keys, so all joins hash-partition on the same expressions and only the right side of each
    join is shuffled.
    """
    if not tables:
        raise ValueError("merge_measures needs at least one table")
    keys = list(keys)
    merged = tables[0]
    for i, right in enumerate(tables[1:], start=1):
        values = [c for c in right.columns if c not in keys]
        r = right.select(*[F.col(f"`{k}`").alias(f"__r{i}_{k}") for k in keys], *values)
        cond = [F.col(f"`{k}`").eqNullSafe(F.col(f"__r{i}_{k}")) for k in keys]
        merged = merged.join(r, cond, "left").drop(*[f"__r{i}_{k}" for k in keys])
    return merged


def month_blocks(headers: DataFrame) -> DataFrame:
    """Each distinct month list of ``headers`` cut into blocks of months that always occur together.

    Two sheets that share one month of a block share all of it, so rows can be matched by block and their
    values by position.  Sheets that all have the same months have a single block.  A month that a header
    repeats is a block of its own, once for each of its columns.
    """
    lists = headers.select("month_list", "months").dropDuplicates(["month_list"])
    columns = lists.select("month_list", F.posexplode("months").alias("pos", "m")).select("month_list", "pos", "m.month", "m.year")
    same_month = Window.partitionBy("month", "year")
    seen = columns.withColumn("lists", F.sort_array(F.collect_set("month_list").over(same_month)))
    seen = seen.withColumn("repeated", F.count(F.lit(1)).over(same_month) > F.size("lists"))
    block = F.sha2(F.to_json(F.struct("lists", F.when(F.col("repeated"), F.struct("month", "year")).alias("month"))), 256)
    blocks = seen.groupBy("month_list", block.alias("block"), F.when(F.col("repeated"), F.col("pos")).alias("column")).agg(
        F.sort_array(F.collect_list(F.struct("year", "month", "pos"))).alias("columns")
    )
    return blocks.groupBy("month_list").agg(F.collect_list(F.struct("block", "columns")).alias("blocks"))


def merge_sheets(
    sheet_rows: DataFrame,
    sheets: Sequence[str] = presets.SHEETS,
    keep: Sequence[str] = (),
    before_months: Callable[[DataFrame], DataFrame] = lambda services: services,
) -> DataFrame:
    """The long tables of ``sheets`` merged as :func:`merge_measures` does, one measure per sheet.

    ``keep`` adds columns of the first sheet's wide rows, such as ``mode_code``.  ``before_months`` changes the merged
    rows while each still holds all its months, in one array for each sheet.  What joins
    or shuffles by service costs a fraction there, and the months stay where their service is.
    """
    headers = sh.header_rows(sheet_rows).withColumn("month_list", F.sha2(F.to_json("months"), 256))
    lists = month_blocks(headers)
    files = headers.select("file_path", "sheet", "month_list")
    # releases share most of their months, so there are few blocks; rows would be several times as large with them
    periods = lists.select(F.inline("blocks")).dropDuplicates(["block"]).select("block", F.transform("columns", lambda c: F.struct(c["month"].alias("month"), c["year"].alias("year"))).alias("period"))
    ids = [f"`{c}`" for c in presets.ID_COLUMNS]
    merged = None
    for sheet in sheets:
        # headers are few beside the rows, which would all be shuffled by file otherwise, a large file into one task
        rows = sh.kept_rows(sheet_rows, [sheet], dealt=False).join(F.broadcast(files), ["file_path", "sheet"])
        rows = rows.join(F.broadcast(lists), "month_list").select("*", F.inline("blocks"))
        # numbers take half the room of their texts in a shuffle
        values = F.transform("columns", lambda c: to_measure(F.get(F.col("cells"), c["pos"] + sh.ID_CELL_COUNT))).alias(sheet)
        # nulls are left out of the JSON text, so a null is equal to a null
        service = F.sha2(F.to_json(F.struct(*ids, "block")), 256).alias("service")
        first = ["block", *keep, *ids] if merged is None else []
        rows = sh.spread(rows.select(service, *first, values), ["service"])
        merged = rows if merged is None else merged.join(rows, "service", "left")
    none = F.array().cast("array<double>")
    services = before_months(merged.select("block", *keep, *ids, *[F.coalesce(s, none).alias(s) for s in sheets]))
    others = [f"`{c}`" for c in services.columns if c not in ("block", *sheets)]
    months = services.join(F.broadcast(periods), "block").select(*others, F.inline(F.arrays_zip("period", *sheets)))
    return months.select(*others, "period.month", "period.year", *sheets)
