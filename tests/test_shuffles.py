"""Months are expanded last, so that joins and shuffles handle services."""

import pytest
from conftest import SHEET_ROW_SCHEMA, sheet

from tidemark import presets
from tidemark.plans import jobs

SERVICE = ["7", None, "A", "Active", "Full Reporter", "1", "Town", "MB", "Bus", "DO", "5"]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [row for name in presets.SHEETS for row in sheet("f", name, ["1/2024"], [SERVICE])]
    spark.createDataFrame(rows, SHEET_ROW_SCHEMA).write.parquet(f"{folder}/sheet_rows.parquet")
    links = "predecessor_ntd_id long, successor_ntd_id long, first_month int, first_year int"
    spark.createDataFrame([(7, 8, 1, 2024)], links).write.parquet(f"{folder}/agency_successors.parquet")
    return folder


def plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def above_months(text):
    """The lines of a plan that stand above the last expansion of months."""
    lines = text.splitlines()
    months = next(i for i, line in enumerate(lines) if "Generate inline(arrays_zip" in line)
    depth = len(lines[months]) - len(lines[months].lstrip(" :+-"))
    return [line for line in lines[:months] if len(line) - len(line.lstrip(" :+-")) < depth]


@pytest.mark.parametrize("job", ["check_foreign_keys", "fact_agency_mode_month", "star_view", "check_primary_key", "rolling_12_month_upt", "calendar_year_totals"])
def test_no_month_is_shuffled_to_find_its_service_or_labels(spark, data_dir, capsys, job):
    above = above_months(plan(getattr(jobs, job)(spark, data_dir), capsys))
    counted = job.startswith("check_")  # checks shuffle counts
    assert not any("Join" in line and "LeftAnti" not in line or "Exchange" in line and not counted for line in above)


def test_equal_rows_are_found_without_sorting_them(spark, data_dir, capsys):
    assert "SortAggregate" not in plan(jobs.duplicate_service_rows(spark, data_dir), capsys)


def sorted_joins(spark, data_dir, capsys, job):
    """The joins of a job that shuffle both sides, if no table is small enough to be broadcast unasked."""
    least = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return [line for line in plan(getattr(jobs, job)(spark, data_dir), capsys).splitlines() if "SortMergeJoin" in line]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", least)


def test_a_large_file_does_not_meet_in_one_task(spark, data_dir, capsys):
    assert not any("file_path" in line for line in sorted_joins(spark, data_dir, capsys, "fact_agency_mode_month"))


def test_the_star_view_does_not_gather_rows_by_file(spark, data_dir, capsys):
    assert not any("file_path" in line for line in sorted_joins(spark, data_dir, capsys, "star_view"))


def test_the_star_view_shuffles_numbers_instead_of_their_texts(spark, data_dir, capsys):
    lines = plan(jobs.star_view(spark, data_dir), capsys).splitlines()
    shuffled = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(service" in line)
    assert not any("RLIKE" in line for line in lines[:shuffled])
    assert any("Project" in line and "RLIKE" in line and "AS UPT" in line for line in lines[shuffled:])


def test_forecasts_read_the_stored_series_only(spark, data_dir, capsys):
    assert "Exchange" not in plan(jobs.ridership_forecast(spark, data_dir), capsys)


def test_estimates_do_not_gather_services_again(spark, data_dir, capsys):
    assert "hashpartitioning(ntd_id" not in plan(jobs.gap_fill_estimates(spark, data_dir), capsys)


@pytest.mark.parametrize("job", ["transform_sheet", "invalid_measure_cells"])
def test_staged_tables_do_not_gather_rows_by_file(spark, data_dir, capsys, job):
    assert not sorted_joins(spark, data_dir, capsys, job)


def test_merged_agencies_are_credited_without_moving_months(spark, data_dir, capsys):
    assert not any("Join" in line or "Exchange" in line for line in above_months(plan(jobs.successor_rollup(spark, data_dir), capsys)))


def test_merged_rows_of_the_star_are_not_gathered_by_file(spark, data_dir, capsys):
    assert not any("file_path" in line for line in sorted_joins(spark, data_dir, capsys, "merge_measures"))
