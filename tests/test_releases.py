"""Successive releases: the history of figures, loads of changed years, and releases that can't be read."""

import random
from itertools import permutations

import pytest
from conftest import HEADER
from test_stored_star import ALPHA, BUS, SMALL, stored, tuples
from test_workbooks import make_workbook

from tidemark.operators import star
from tidemark.plans import ingest, releases
from tidemark.streaming import releases as history
from tidemark.streaming import workbooks as stream

FILES = "path string, modification_time timestamp, length long, content binary"
RAIL = [*ALPHA, "HR", "Rail", "DO"]
#: A download cut off at once, made up for the tests.
DAMAGED = b"PK damaged"


def workbook(months, *rows):
    cell = lambda text: "<c/>" if text is None else f'<c t="inlineStr"><is><t>{text}</t></is></c>'
    body = "".join(f"<row>{''.join(map(cell, row))}</row>" for row in [HEADER + months, *rows])
    return make_workbook(dict.fromkeys(("UPT", "VRM", "VRH", "VOMS"), body), [])


def land(spark, folder, *files):
    rows = [(path, None, len(content), content) for path, content in files]
    spark.createDataFrame(rows, FILES).coalesce(1).write.mode("append").parquet(folder)


def test_history_is_the_same_in_any_order_of_files(spark, work_dir):
    months = ["12/2022", "1/2023"]
    files = [
        ("x/2023-01/a.xlsx", workbook(months, BUS + ["5", "7"])),
        ("x/2023-02/a.xlsx", workbook(months, BUS + ["5", "8"], RAIL + ["1", None])),
        ("x/2023-03/a.xlsx", workbook(months, BUS + ["5", "7"])),
        ("x/2023-03/b.xlsx", workbook(months, RAIL + ["1", None], RAIL + ["1", None])),
        ("x/2023-04/a.xlsx", DAMAGED),
    ]
    expected = {
        ("MB", 2022, 12, 5.0, "2023-01", "2023-03"), ("MB", 2023, 1, 7.0, "2023-01", "2023-01"), ("MB", 2023, 1, 8.0, "2023-02", "2023-02"),
        ("MB", 2023, 1, 7.0, "2023-03", "2023-03"), ("HR", 2022, 12, 1.0, "2023-02", "2023-03"),
    }
    for number, order in enumerate([(0, 1, 2, 3, 4), (4, 3, 2, 1, 0), (2, 0, 3, 4, 1)]):
        folder, state = f"{work_dir}/land-{number}", f"{work_dir}/state-{number}"
        for i in order:  # each file is a batch of its own, and each call resumes where the last one stopped
            land(spark, folder, files[i])
            found = history.release_history(spark, folder, state).history()
        rows = found.where("measure = 'VRM'").drop("ntd_id", "tos_code", "measure").collect()
        assert {tuple(r) for r in rows} == expected and len(rows) == len(expected)
        assert found.count() == 4 * len(expected)


def test_runs_follow_from_which_releases_show_a_value(spark):
    dice = random.Random(8)
    names = list("abcdef")
    shown = {v: {r for r in names if dice.random() < 0.6} for v in range(40)}
    figure = lambda v: (1, "MB", None, "UPT", 2020, 1, float(v))
    for order in dice.sample(list(permutations(names)), 2):
        known, runs = [], spark.createDataFrame([], f"{history.FIGURE_SCHEMA}, first_release string, until string")
        for batch in (order[:2], order[1:4], order[4:]):  # one release comes in two parts
            part = [(*figure(v), r) for v in shown for r in batch if r in shown[v] and (r != order[1] or v % 2 == (batch[0] == r))]
            runs = history.update_runs(runs, spark.createDataFrame(part, f"{history.FIGURE_SCHEMA}, release string"), known, [r for r in batch if r not in known])
            known += [r for r in batch if r not in known]
        after = dict(zip(names, [*names[1:], history.OPEN]))
        expected = set()
        for v, releases_ in shown.items():
            text = "".join(r if r in releases_ else " " for r in names)
            expected |= {(float(v), run[0], after[run[-1]]) for run in text.split()}
        assert {(r.value, r.first_release, r.until) for r in runs.collect()} == expected


@pytest.fixture(scope="module")
def three_releases():
    months = ["12/2021", "12/2022"]
    late = [*RAIL[:3], "Inactive", SMALL, *RAIL[5:]]
    return [
        ("x/2023-03/a.xlsx", workbook(months, late + ["1", "1"], BUS + ["5", "9"])),
        ("x/2023-01/a.xlsx", workbook(months, BUS + ["5", "7"])),
        ("x/2023-02/a.xlsx", workbook(months, BUS + ["5", "7"], BUS + ["5", "7"])),  # a repeated service: refused
        ("x/2023-02/copy.xlsx", DAMAGED),
        ("x/2023-04/a.xlsx", DAMAGED),
    ]


def test_releases_are_compared_and_only_changed_years_are_stored(spark, work_dir, three_releases):
    files = spark.createDataFrame(three_releases, "path string, content binary")
    found = releases.load_changed_years(spark, files, "changed_years", work_dir)
    # twice the row in each of four sheets makes 16 merged rows
    expected = {("2023-01", 2021, 1, 1, 0), ("2023-01", 2022, 1, 1, 0), ("2023-02", 2021, 16, 15, 0), ("2023-02", 2022, 16, 15, 0), ("2023-03", 2021, 2, 1, 15), ("2023-03", 2022, 2, 2, 16)}
    assert {(r.release, r.year, r.rows, r.added, r.removed) for r in found.collect()} == expected
    assert tuples(spark.table("changed_years.status")) == {(1, "Active"), (2, "Inactive")}  # the new label comes first, yet Active keeps its id

    revised = workbook(["12/2021", "12/2022"], [*RAIL[:3], "Inactive", SMALL, *RAIL[5:]] + ["1", "1"], BUS + ["5", "10"])
    before = spark.table("changed_years.current_load").first()
    releases.load_changed_years(spark, spark.createDataFrame([("x/2023-05/a.xlsx", revised)], "path string, content binary"), "changed_years", work_dir)
    after = spark.table("changed_years.current_load").first()
    assert after.load != before.load and after.year_loads == {0: "", 2021: before.year_loads[2021], 2022: after.load}
    ingest.workbook_to_warehouse(spark, spark.createDataFrame([("x/2023-05/a.xlsx", revised)], "path string, content binary"), "full_load", work_dir)
    labels = lambda database: tuples(spark.table(f"{database}.star").drop("status_id", "reporter_id", "mode_id", "tos_id"))
    assert labels("changed_years") == labels("full_load")


def test_a_listing_without_any_readable_file_keeps_the_earlier_star(spark, work_dir):
    good = spark.createDataFrame([("u/a", workbook(["12/2022"], BUS + ["5"]))], "url string, content binary")
    ingest.listing_to_warehouse(spark, spark.createDataFrame([("u/a",)], "file_url string"), good, database="no_file", root=work_dir)
    before = stored(spark, "no_file")
    with pytest.warns(UserWarning, match="not published"):
        fact = ingest.listing_to_warehouse(spark, spark.createDataFrame([("u/b",), ("u/c",)], "file_url string"), good, database="no_file", root=work_dir)
    assert fact.count() == 0 and fact.columns == list(star.FACT_COLUMNS)
    assert stored(spark, "no_file") == before


def test_a_damaged_newer_release_does_not_stop_the_stream(spark, work_dir):
    def ingested():
        query, state = stream.incremental_workbook_ingest(spark, f"{work_dir}/land", f"{work_dir}/state", database="damaged_release")
        query.awaitTermination()
        return [(r.year, r.UPT) for r in state.current_fact().collect()]

    land(spark, f"{work_dir}/land", ("x/2023-09/a.xlsx", DAMAGED))
    assert ingested() == []
    land(spark, f"{work_dir}/land", ("x/2023-01/a.xlsx", workbook(["12/2022"], BUS + ["5"])))
    assert ingested() == [(2022, 5.0)]
    land(spark, f"{work_dir}/land", ("x/2023-02/a.xlsx", workbook(["12/2022"], BUS + ["6"])))
    land(spark, f"{work_dir}/land", ("x/2022-12/a.xlsx", workbook(["12/2022"], BUS + ["4"])))
    assert ingested() == [(2022, 6.0)] and tuples(spark.table("damaged_release.status")) == {(1, "Active")}
