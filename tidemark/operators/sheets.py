"""Month-per-column sheets: headers, kept service rows, the unpivot to long tables and sheet checks.

Input is a table of decoded sheet rows ``(file_path, sheet, row_idx, cells)`` where row 0 is the
header and data rows put the identifier cells first, then one value per month column.

Every data row is matched with its own file's header by a join on ``(file_path, sheet)``.  A header
stands for a whole sheet and most are alike, so each different one is broadcast once, with a short row for
each file and sheet; the data rows stay where they are, however large a file is.  The unpivot is
a single ``inline`` over the header's month list zipped with the row's cells, so it never
shuffles, and identifiers are cleaned and decoded once per wide row, before the expansion.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark import presets
from tidemark.functions.text import (
    clean_name_column,
    decode_code,
    is_number,
    pad_id,
    to_measure,
    ustrip,
)

# Cell positions (0-based) of the identifier columns in a data row.
NTD_ID_POS = 0
LEGACY_ID_POS = 1
AGENCY_POS = 2
STATUS_POS = 3
REPORTER_TYPE_POS = 4
UACE_CD_POS = 5
UZA_NAME_POS = 6
MODE_POS = 7
THREE_MODE_POS = 8
TOS_POS = 9
ID_CELL_COUNT = 10

# Cell texts that stand for an empty value, compared lower-cased once trimmed.
MISSING_MARKERS = ("", "n/a", "na", "null", "nan")

_SEPARATOR_RUN = r"[ /:,?().\-]+"


def cell(i: int) -> Column:
    """The i-th (0-based) cell of the row; null when the row is shorter."""
    return F.get(F.col("cells"), i)


def header_rows(sheet_rows: DataFrame) -> DataFrame:
    """One row per file and sheet: its header cells and the list of month columns.

    ``months`` holds ``struct(month, year)`` for each header cell after the identifiers, split
    from the cleaned ``M/YYYY`` text and stripped.  Exact copies of a header row collapse.
    """
    h = sheet_rows.where(F.col("row_idx") == 0).select("file_path", "sheet", "cells").dropDuplicates(
        ["file_path", "sheet"]
    )
    month_cells = F.slice(
        F.col("cells"), ID_CELL_COUNT + 1, F.greatest(F.size("cells") - ID_CELL_COUNT, F.lit(0))
    )

    def period(text: Column) -> Column:
        flat = F.regexp_replace(F.lower(text), _SEPARATOR_RUN, "_")
        return F.struct(
            ustrip(F.split_part(flat, F.lit("_"), F.lit(1))).alias("month"),
            ustrip(F.split_part(flat, F.lit("_"), F.lit(2))).alias("year"),
        )

    return h.select(
        "file_path",
        "sheet",
        F.col("cells").alias("header"),
        F.transform(month_cells, period).alias("months"),
    )


def last_period(sheet_rows: DataFrame) -> int:
    """The latest month column of all headers, as ``year * 12 + month - 1``; 0 without any."""
    months = header_rows(sheet_rows).select(F.inline("months"))
    period = F.col("year").try_cast("int") * 12 + F.col("month").try_cast("int") - 1
    return months.agg(F.max(period)).first()[0] or 0


def data_rows(sheet_rows: DataFrame, sheets: Sequence[str] | None = None) -> DataFrame:
    """Data rows (row_idx > 0), optionally of some sheets only; the filter reaches the scan."""
    rows = sheet_rows.where(F.col("row_idx") > 0)
    if sheets is not None:
        rows = rows.where(F.col("sheet").isin(list(sheets)))
    return rows


def is_kept() -> Column:
    """A service row: its agency id and urbanized area code cells are numbers once trimmed."""
    return is_number(cell(NTD_ID_POS)) & is_number(cell(UACE_CD_POS))


def identifier_columns(
    mode_labels: Mapping[str, str] = presets.MODE_LABELS,
    tos_labels: Mapping[str, str] = presets.TOS_LABELS,
) -> list[Column]:
    """The ten cleaned identifiers of a kept row, in sheet order."""
    return [
        pad_id(cell(NTD_ID_POS)).alias("ntd_id"),
        F.coalesce(cell(LEGACY_ID_POS), F.lit("")).alias("legacy_ntd_id"),
        cell(AGENCY_POS).alias("agency"),
        cell(STATUS_POS).alias("status"),
        cell(REPORTER_TYPE_POS).alias("reporter_type"),
        pad_id(cell(UACE_CD_POS)).alias("uace_cd"),
        cell(UZA_NAME_POS).alias("uza_name"),
        decode_code(cell(MODE_POS), mode_labels, presets.UNKNOWN).alias("mode"),
        cell(THREE_MODE_POS).alias("3_mode"),
        decode_code(cell(TOS_POS), tos_labels, presets.UNKNOWN).alias("tos"),
    ]


def with_headers(rows: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Attach each row's file header (``header``, ``months``) by file and sheet."""
    headers = header_rows(sheet_rows).withColumn("header_id", F.sha2(F.to_json("header"), 256))
    different = headers.select("header_id", "header", "months").dropDuplicates(["header_id"])
    known = rows.join(F.broadcast(headers.select("file_path", "sheet", "header_id")), ["file_path", "sheet"])
    return known.join(F.broadcast(different), "header_id").drop("header_id")


def spread(rows: DataFrame, keys: Sequence[str] = ("file_path", "sheet", "row_idx")) -> DataFrame:
    """Rows dealt evenly by key, since each wide row becomes one long row per month.

    A whole release can come as one row group, which a single task would otherwise unpivot.
    """
    spark = rows.sparkSession
    tasks = max(2 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return rows.repartition(tasks, *keys)


def kept_rows(
    sheet_rows: DataFrame,
    sheets: Sequence[str],
    mode_labels: Mapping[str, str] = presets.MODE_LABELS,
    tos_labels: Mapping[str, str] = presets.TOS_LABELS,
    dealt: bool = True,
) -> DataFrame:
    """Kept rows of the given sheets, wide: position, cleaned identifiers, raw codes and cells.

    They are dealt out evenly first; leave that out where the months aren't expanded, or only after a shuffle.
    """
    rows = data_rows(sheet_rows, sheets).where(is_kept())
    return (spread(rows) if dealt else rows).select(
        "file_path",
        "sheet",
        "row_idx",
        *identifier_columns(mode_labels, tos_labels),
        cell(MODE_POS).alias("mode_code"),
        cell(TOS_POS).alias("tos_code"),
        "cells",
    )


def service_rows(
    sheet_rows: DataFrame,
    sheets: Sequence[str],
    mode_labels: Mapping[str, str] = presets.MODE_LABELS,
    tos_labels: Mapping[str, str] = presets.TOS_LABELS,
) -> DataFrame:
    """Kept rows with the month list of their file's header."""
    return with_headers(kept_rows(sheet_rows, sheets, mode_labels, tos_labels), sheet_rows).drop("header")


def month_values(value_name: str = "value") -> Column:
    """The row's values as ``array<struct(month, year, value)>``, one for each month of its header."""
    cells = F.col("cells")
    return F.transform(
        F.col("months"),
        lambda m, i: F.struct(
            m["month"].alias("month"),
            m["year"].alias("year"),
            to_measure(F.get(cells, i + ID_CELL_COUNT)).alias(value_name),
        ),
    )


def unpivot_months(wide: DataFrame, value_name: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Wide service rows -> one row per month column of the row's header, empty cells kept.

    Rows out = rows in x months.  A cell cut from the end of a short row reads as null.
    """
    return wide.select(*keep, *presets.ID_COLUMNS, F.inline(month_values(value_name)))


def long_rows(sheet_rows: DataFrame, sheets: Sequence[str] = presets.SHEETS) -> DataFrame:
    """Long rows of several sheets at once, tagged with ``sheet``; the value column is ``value``."""
    return unpivot_months(service_rows(sheet_rows, sheets), "value", keep=["sheet"])


def transform_sheet(
    sheet_rows: DataFrame, sheet: str = "UPT", value_name: str | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """One wide sheet -> long table: twelve identifier columns and the measure named after the sheet.

    ``keep`` adds columns of the wide row, such as the raw ``mode_code`` and ``tos_code``, before
    the identifiers.
    """
    return unpivot_months(service_rows(sheet_rows, [sheet]), value_name or sheet, keep=keep)


def rows_without_keys(sheet_rows: DataFrame) -> DataFrame:
    """Data rows dropped for lacking a numeric agency id or area code, footers included."""
    reason = F.when(~is_number(cell(NTD_ID_POS)), F.lit("no ntd_id")).otherwise(F.lit("no uace_cd"))
    return (
        data_rows(sheet_rows)
        .where(~is_kept())
        .select("file_path", "sheet", "row_idx", reason.alias("reason"), cell(TOS_POS).alias("label"))
    )


def invalid_measure_cells(sheet_rows: DataFrame) -> DataFrame:
    """Month cells of kept rows holding text that is neither empty, a missing marker, nor a number."""
    kept = with_headers(data_rows(sheet_rows).where(is_kept()), sheet_rows)
    cells = F.col("cells")
    entries = F.transform(
        F.col("months"),
        lambda m, i: F.struct(
            m["month"].alias("month"),
            m["year"].alias("year"),
            F.get(cells, i + ID_CELL_COUNT).alias("raw"),
        ),
    )
    raw = F.col("raw")
    trimmed = F.lower(ustrip(raw))
    return (
        kept.select("file_path", "sheet", "row_idx", F.inline(entries))
        .where(raw.isNotNull() & ~trimmed.isin(list(MISSING_MARKERS)) & ~is_number(raw))
    )


def footer_totals(sheet_rows: DataFrame) -> DataFrame:
    """The publisher's total rows (no identifiers, a label in the TOS cell), as a long table."""
    no_ids = F.lit(True)
    for i in range(TOS_POS):
        no_ids = no_ids & cell(i).isNull()
    footers = data_rows(sheet_rows).where(no_ids & cell(TOS_POS).isNotNull())
    return with_headers(footers, sheet_rows).select(
        "file_path", "sheet", ustrip(cell(TOS_POS)).alias("label"), F.inline(month_values())
    )


def duplicate_service_rows(sheet_rows: DataFrame) -> DataFrame:
    """Data rows identical in every cell within one file and sheet, one row per group of two or more."""
    cells = F.sha2(F.to_json("cells"), 256)
    # equal rows have equal ids; as a key the id needs no sorting of whole rows, as a text to aggregate would
    return (
        data_rows(sheet_rows)
        .groupBy("file_path", "sheet", cells.alias("digest"), cell(NTD_ID_POS).alias("ntd_id"))
        .agg(F.min("row_idx").alias("first_row_idx"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("file_path", "sheet", "first_row_idx", "copies", "ntd_id")
    )


def key_fanout_report(sheet_rows: DataFrame, sheets: Sequence[str] = presets.SHEETS) -> DataFrame:
    """Service-month keys seen more than once in a sheet's long table (null equals null).

    Only services that have several rows in a sheet, or a header that names a month twice, are expanded to months.
    """
    service = F.sha2(F.to_json(F.struct("sheet", *[f"`{c}`" for c in presets.ID_COLUMNS])), 256)
    rows = kept_rows(sheet_rows, sheets, dealt=False).withColumn("service", service)
    several = rows.groupBy("service").agg((F.count(F.lit(1)) > 1).alias("several")).where("several")
    headers = header_rows(sheet_rows).withColumn("twice", F.size("months") > F.size(F.array_distinct("months"))).drop("header")
    repeated = rows.join(several, "service", "left").join(headers, ["file_path", "sheet"]).where("several or twice")
    return (
        unpivot_months(repeated, keep=["sheet"])
        .groupBy("sheet", *presets.KEY_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(*presets.KEY_COLUMNS, "sheet", "copies")
    )


def decode_codes(
    sheet_rows: DataFrame,
    sheet: str = "UPT",
    mode_labels: Mapping[str, str] = presets.MODE_LABELS,
    tos_labels: Mapping[str, str] = presets.TOS_LABELS,
) -> DataFrame:
    """Kept rows of one sheet counted per raw (mode, tos) code pair, with the decoded labels."""
    kept = data_rows(sheet_rows, [sheet]).where(is_kept())
    return (
        kept.groupBy(cell(MODE_POS).alias("raw_mode"), cell(TOS_POS).alias("raw_tos"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            "raw_mode",
            "raw_tos",
            decode_code(F.col("raw_mode"), mode_labels, presets.UNKNOWN).alias("mode"),
            decode_code(F.col("raw_tos"), tos_labels, presets.UNKNOWN).alias("tos"),
            "rows",
        )
    )


def clean_names(sheet_rows: DataFrame) -> DataFrame:
    """Each distinct non-null header cell and the column name it cleans to."""
    raw = (
        sheet_rows.where(F.col("row_idx") == 0)
        .select(F.explode("cells").alias("raw_header"))
        .where(F.col("raw_header").isNotNull())
        .distinct()
    )
    return raw.select("raw_header", clean_name_column("raw_header").alias("clean_name"))


def sheet_header_check(
    sheet_rows: DataFrame,
    identifiers: Sequence[str] = presets.ID_COLUMNS,
    reference_sheet: str = "UPT",
) -> DataFrame:
    """Problems of each sheet header: missing identifiers, bad or duplicate names, disagreement.

    A header must name every identifier, name every other column ``<month>_<year>`` with a month
    from 1 to 12 and a four-digit year, use no name twice, and equal the header of the
    reference sheet of the same file.
    """
    headers = sheet_rows.where(F.col("row_idx") == 0).select("file_path", "sheet", "cells").distinct()
    names = clean_names(sheet_rows).select(F.col("raw_header").alias("raw"), "clean_name")
    cols = headers.select("file_path", "sheet", F.posexplode("cells").alias("pos", "raw")).join(
        names, "raw", "left"
    )
    ids = F.array(*[F.lit(i) for i in identifiers])
    month_ok = F.col("clean_name").rlike(r"^[0-9]{1,2}_[0-9]{4}$") & F.split_part(
        F.col("clean_name"), F.lit("_"), F.lit(1)
    ).cast("int").between(1, 12)
    bad = cols.where(~F.coalesce(F.array_contains(ids, F.col("clean_name")), F.lit(False)) & ~F.coalesce(month_ok, F.lit(False))).select(
        "file_path", "sheet", F.lit("bad column").alias("problem"), F.col("clean_name").alias("column")
    )
    dup = (
        cols.where(F.col("clean_name").isNotNull())
        .groupBy("file_path", "sheet", "clean_name")
        .count()
        .where(F.col("count") > 1)
        .select("file_path", "sheet", F.lit("duplicate name").alias("problem"), F.col("clean_name").alias("column"))
    )
    present = cols.groupBy("file_path", "sheet").agg(F.collect_set("clean_name").alias("names"))
    missing = present.select(
        "file_path", "sheet", F.explode(F.array_except(ids, F.col("names"))).alias("column")
    ).select("file_path", "sheet", F.lit("missing identifier").alias("problem"), "column")
    ref = headers.where(F.col("sheet") == reference_sheet).select(
        "file_path", F.col("cells").alias("ref_cells")
    )
    differs = (
        headers.join(ref, "file_path", "inner")
        .where(~F.col("cells").eqNullSafe(F.col("ref_cells")))
        .select("file_path", "sheet", F.lit("differs").alias("problem"), F.lit(None).cast("string").alias("column"))
    )
    return missing.unionByName(bad).unionByName(dup).unionByName(differs)


def sheet_alignment_check(sheet_rows: DataFrame, sheets: Sequence[str] = presets.SHEETS) -> DataFrame:
    """Rows where a sheet lacks a row of its file or names another service than the first sheet.

    The first ten cells are compared, null equal to null.  When the first sheet lacks the row,
    every sheet that has it is reported.
    """
    first = sheets[0]
    ids = F.transform(F.sequence(F.lit(0), F.lit(ID_CELL_COUNT - 1)), lambda i: F.get(F.col("cells"), i))
    rows = (
        sheet_rows.where(F.col("sheet").isin(list(sheets)))
        .select("file_path", "row_idx", "sheet", ids.alias("ids"))
        .distinct()
    )
    positions = rows.select("file_path", "row_idx").distinct()
    expected = positions.select(
        "file_path", "row_idx", F.explode(F.array(*[F.lit(s) for s in sheets])).alias("sheet")
    )
    ref = rows.where(F.col("sheet") == first).select("file_path", "row_idx", F.col("ids").alias("ref_ids"))
    joined = expected.join(rows, ["file_path", "row_idx", "sheet"], "left").join(ref, ["file_path", "row_idx"], "left")
    has_row = F.col("ids").isNotNull()
    has_ref = F.col("ref_ids").isNotNull()
    report = F.when(~has_ref, has_row).otherwise(~has_row | ~F.col("ids").eqNullSafe(F.col("ref_ids")))
    return joined.where(report).select("file_path", "row_idx", "sheet").distinct()


def wide_sheet(sheet_rows: DataFrame, sheet: str = "UPT") -> DataFrame:
    """One sheet's data rows as a table whose columns are named by its cleaned header.

    Only the distinct cleaned headers of the sheet reach the driver; files whose headers
    clean differently are rejected, since their columns would not line up.
    """
    headers = (
        sheet_rows.where((F.col("row_idx") == 0) & (F.col("sheet") == sheet))
        .select("cells")
        .distinct()
        .limit(2)
        .collect()
    )
    if not headers:
        raise ValueError(f"no header row for sheet {sheet!r}")
    if len(headers) > 1:
        raise ValueError(f"files disagree on the header of sheet {sheet!r}; run sheet_header_check")
    from tidemark.functions.text import clean_name

    names = [clean_name(h) if h is not None else f"column_{i}" for i, h in enumerate(headers[0]["cells"])]
    if len(set(names)) != len(names):
        raise ValueError(f"header of sheet {sheet!r} cleans to repeated names")
    rows = data_rows(sheet_rows, [sheet])
    return rows.select("file_path", "row_idx", *[F.get(F.col("cells"), i).alias(n) for i, n in enumerate(names)])
