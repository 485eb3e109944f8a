"""Headers, names, submissions, mergers and the master file on a few fixed rows."""

import pytest
from conftest import HEADER, SHEET_ROW_SCHEMA, sheet

from tidemark.functions.text import clean_name
from tidemark.operators import successors
from tidemark.operators import sheets as sh


@pytest.mark.parametrize(
    "raw, cleaned",
    [("NTD ID", "ntd_id"), ("1/2002", "1_2002"), ("Passagers à l'étage", "passagers_a_letage"), ("Driver’s  Hours", "drivers_hours"), ("Cost (USD)", "cost_usd_"), ("a.b-c: d?", "a_b_c_d_"), ("", ""), (None, None)],
)
def test_clean_name(raw, cleaned):
    assert clean_name(raw) == cleaned


def test_clean_names_lists_each_header_cell_once(spark):
    rows = [("a", "UPT", 0, ["NTD ID", "Été", None]), ("a", "VRM", 0, ["NTD ID", "1/2002"]), ("a", "UPT", 1, ["not a header"])]
    found = sh.clean_names(spark.createDataFrame(rows, SHEET_ROW_SCHEMA)).collect()
    assert sorted(map(tuple, found)) == [("1/2002", "1_2002"), ("NTD ID", "ntd_id"), ("Été", "ete")]


def test_header_problems_are_told_apart(spark):
    rows = sheet("good", "UPT", ["1/2002"], []) + sheet("good", "VRM", ["1/2002"], [])
    rows += sheet("bad", "UPT", ["1/2002", "13/2002", "Total"], []) + sheet("bad", "VRM", ["1/2002", "1.2002"], [])
    rows += [("short", "VRM", 0, HEADER[:8] + ["1/2002"])]
    found = {(r.file_path, r.sheet, r.problem, r.column) for r in sh.sheet_header_check(spark.createDataFrame(rows, SHEET_ROW_SCHEMA)).collect()}
    assert found == {
        ("bad", "UPT", "bad column", "13_2002"), ("bad", "UPT", "bad column", "total"), ("bad", "VRM", "duplicate name", "1_2002"), ("bad", "VRM", "differs", None),
        ("short", "VRM", "missing identifier", "3_mode"), ("short", "VRM", "missing identifier", "tos"),
    }


def test_trips_go_to_the_successor_from_the_merger_on(spark, work_dir):
    links = spark.createDataFrame([(1, 2, 2023, 6), (2, 3, 2024, 1), (1, 2, 2023, 6), (7, 8, 2020, 1), (7, 9, 2020, 1)], "predecessor_ntd_id long, successor_ntd_id long, first_year int, first_month int")
    rows = [("00001", "Bus", "DO", y, m, 10.0) for y, m in (("2023", "5"), ("2023", "6"))] + [("00003", "Bus", "DO", "2023", "6", 5.0), ("00007", "Bus", "DO", "2023", "6", 1.0)]
    merged = spark.createDataFrame(rows, "ntd_id string, mode string, tos string, year string, month string, UPT double")
    found = successors.successor_rollup(merged, links, successors.final_successor(links, work_dir))
    assert {(r.ntd_id, r.month, r.upt) for r in found.collect()} == {(1, 5, 10.0), (3, 6, 15.0), (7, 6, 1.0)}
