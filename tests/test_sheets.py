from conftest import SHEET_ROW_SCHEMA, sheet

from tidemark import presets
from tidemark.operators import merge
from tidemark.operators import sheets as sh

MONTHS = ["1/2002", "2/2002"]
IDS = ["42", None, "Bus Co", "Active", "Full Reporter: Operating", "27932", "Big City", "MB", "Bus", "DO"]


def rows(spark, extra=()):
    data = []
    for name in presets.SHEETS:
        data += sheet(
            "f/2024-05/a.xlsx",
            name,
            MONTHS,
            [
                IDS + ["1,204", " 7 "],
                IDS[:5] + [None] + IDS[6:] + ["1", "2"],  # rural: no area code, dropped
                [None] * 9 + ["Total", "100"],  # footer, dropped
                ["123456.0", "", "Taxi", None, None, "5", "Town", "mb", None, "TX", "N/A"],  # short row
            ],
        )
    return spark.createDataFrame(data + list(extra), SHEET_ROW_SCHEMA)


def test_transform_sheet_keeps_rows_times_months(spark):
    long = sh.transform_sheet(rows(spark), "UPT").collect()
    assert len(long) == 2 * len(MONTHS)
    by = {(r.ntd_id, r.month): r for r in long}
    assert by[("00042", "1")].UPT is None  # "1,204" is not a number
    assert by[("00042", "2")].UPT == 7.0
    assert by[("123456", "1")].UPT is None and by[("123456", "2")].UPT is None
    assert by[("123456", "1")].uace_cd == "00005"
    assert by[("123456", "1")].mode == presets.UNKNOWN  # lower-case code is not mapped
    assert by[("00042", "1")].mode == "Bus" and by[("00042", "1")].tos == "Direct Operations"
    assert by[("00042", "1")].legacy_ntd_id == ""


def test_merge_multiplies_repeated_keys(spark):
    twice = []
    for name in presets.SHEETS:
        twice += [("f/2024-05/a.xlsx", name, 9, IDS + ["3", "4"])]
    df = rows(spark, twice)
    merged = merge.merge_measures([sh.transform_sheet(df, s) for s in presets.SHEETS])
    key = merged.where("ntd_id = '00042' and month = '2'")
    # The key is present twice in all four sheets: 2 x 2 x 2 x 2 rows.
    assert key.count() == 16
    assert merged.where("ntd_id = '123456'").count() == 2


def test_rows_without_keys_and_invalid_cells(spark):
    dropped = sh.rows_without_keys(rows(spark)).where("sheet = 'UPT'").count()
    assert dropped == 2
    bad = sh.invalid_measure_cells(rows(spark)).where("sheet = 'UPT'").collect()
    assert len(bad) == 1


def test_merging_whole_rows_equals_merging_months(spark):
    """Files with other months, a month that a header repeats, a repeated service and a missing one."""
    data = []
    for i, name in enumerate(presets.SHEETS):
        months = [["1/2002", "2/2002", "3/2002"], ["2/2002", "1/2002"], ["1/2002", "1/2002"], ["5/2002"]][i]
        data += sheet("a", name, months, [IDS + ["1", "2", "3"], IDS + ["4", "5"], ["7", *IDS[1:], str(i)]])
        data += sheet("b", name, ["1/2002", None], [IDS + ["6", "7"]] + ([["8", *IDS[1:], "9"]] if i != 1 else []))
    df = spark.createDataFrame(data, SHEET_ROW_SCHEMA)
    by_month = merge.merge_measures([sh.transform_sheet(df, s) for s in presets.SHEETS])
    by_row = merge.merge_sheets(df)
    assert by_row.columns == by_month.columns
    rows = [sorted(map(repr, x.collect())) for x in (by_row, by_month)]
    assert rows[0] == rows[1] and len(rows[0]) > 20


def test_reports_on_codes_footers_and_repeated_rows(spark):
    f = "f/2024-05/a.xlsx"
    df = rows(spark, [(f, "UPT", 9, IDS + ["1,204", " 7 "])])  # the first service again, in one sheet only
    codes = {tuple(r) for r in sh.decode_codes(df).collect()}
    assert codes == {("MB", "DO", "Bus", "Direct Operations", 2), ("mb", "TX", "Unknown", "Taxi", 1)}
    totals = sorted((r.sheet, r.label, r.month, r.value) for r in sh.footer_totals(df).where("sheet = 'UPT'").collect())
    assert totals == [("UPT", "Total", "1", 100.0), ("UPT", "Total", "2", None)]
    assert [tuple(r) for r in sh.duplicate_service_rows(df).collect()] == [(f, "UPT", 1, 2, "42")]
    assert sorted((r.ntd_id, r.month, r.sheet, r.copies) for r in sh.key_fanout_report(df).collect()) == [("00042", m, "UPT", 2) for m in "12"]
    assert {tuple(r) for r in sh.sheet_alignment_check(df).collect()} == {(f, 9, s) for s in ("VRM", "VRH", "VOMS")}
    wide = sh.wide_sheet(df)
    assert wide.columns[:3] == ["file_path", "row_idx", "ntd_id"] and wide.columns[-2:] == ["1_2002", "2_2002"]
    assert wide.where("row_idx = 1").first()["2_2002"] == " 7 "
