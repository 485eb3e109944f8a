"""The questions asked of merged measures, on a few rows with known answers."""

import pytest

from tidemark.operators import analytics as an

SCHEMA = (
    "ntd_id string, uace_cd string, status string, mode string, month string, year string, "
    "UPT double, VRM double, VRH double, VOMS double, tos string, 3_mode string"
)


@pytest.fixture(scope="module")
def merged(spark):
    rows = [
        ("1", "10", "Active", "Bus", "12", "2019", 100.0, 50.0, 10.0, 5.0),
        ("1", "10", "Active", "Bus", "12", "2020", 50.0, 25.0, 5.0, 4.0),
        ("1", "10", "Active", "Bus", "2", "2021", 25.0, None, 5.0, 3.0),
        ("2", "20", "Inactive", "Bus", "12", "2020", 150.0, 50.0, 5.0, 7.0),
        ("2", "20", "Inactive", "Bus", "1", "2021", None, None, None, None),
        ("2", "20", "Inactive", "Rail", "12", "2020", 10.0, 5.0, 1.0, 8.0),
    ]
    return spark.createDataFrame([(*r, "DO", None) for r in rows], SCHEMA)


def answers(df, *drop):
    return sorted((tuple(r) for r in df.drop("tos", "3_mode", *drop).collect()), key=str)


def expect(df, rows, *drop):
    assert answers(df, *drop) == sorted(rows, key=str)


def test_coverage_and_yearly_totals_of_services(merged):
    expect(an.service_coverage(merged), [("1", "Bus", 2019, 12, 2021, 2, 12), ("2", "Bus", 2020, 12, 2020, 12, 0), ("2", "Rail", 2020, 12, 2020, 12, 0)])
    yearly = [("1", "Bus", 2019, 100.0, 50.0, 1), ("1", "Bus", 2020, 50.0, 25.0, 1), ("1", "Bus", 2021, 25.0, None, 1)]
    yearly += [("2", "Bus", 2020, 150.0, 50.0, 1), ("2", "Bus", 2021, None, None, 0), ("2", "Rail", 2020, 10.0, 5.0, 1)]
    expect(an.calendar_year_totals(merged), yearly)


def test_industry_totals_have_three_levels(merged):
    december = an.industry_totals_rollup(merged).where("year = 2020").drop("year", "month")
    bus, rail = (200.0, 75.0, 10.0), (10.0, 5.0, 1.0)
    expect(december, [(None, 0, 210.0, 80.0, 11.0), ("Bus", 1, *bus), ("Rail", 1, *rail), ("Bus", 2, *bus), ("Rail", 2, *rail)])


def test_change_and_recovery_compare_the_same_month(merged):
    change = [("Bus", 2019, 12, 100.0, None, None), ("Bus", 2020, 12, 200.0, 100.0, 1.0), ("Bus", 2021, 1, None, None, None)]
    expect(an.yoy_change_by_mode(merged), [*change, ("Bus", 2021, 2, 25.0, None, None), ("Rail", 2020, 12, 10.0, None, None)])
    expect(an.recovery_vs_baseline_year(merged), [("Bus", 2020, 12, 2.0), ("Bus", 2021, 1, None), ("Bus", 2021, 2, None), ("Rail", 2020, 12, None)])


def test_shares_productivity_and_peaks(merged):
    shares = [(2019, "10", 100.0, 1.0), (2020, "10", 50.0, 50 / 210), (2020, "20", 160.0, 160 / 210), (2021, "10", 25.0, 1.0), (2021, "20", None, None)]
    expect(an.uza_upt_share(merged), shares)
    expect(an.service_productivity(merged), [("Bus", 2019, 100.0, 50.0, 10.0, 10.0, 2.0), ("Bus", 2020, 200.0, 75.0, 10.0, 20.0, 200 / 75), ("Rail", 2020, 10.0, 5.0, 1.0, 10.0, 2.0)])
    expect(an.peak_vehicles_by_agency_year(merged), [("1", 2019, 5.0, 12), ("1", 2020, 4.0, 12), ("1", 2021, 3.0, 2), ("2", 2020, 15.0, 12)])


def test_who_reports(merged):
    expect(an.reporting_completeness(merged), [(2019, 12, 1, 1, 1.0), (2020, 12, 1, 1, 1.0), (2021, 2, 1, 1, 1.0)])
    expect(an.inactive_agencies_reporting(merged, 2021 * 12 + 1), [("2", "Bus", 1), ("2", "Rail", 1)])
    expect(an.inactive_agencies_reporting(merged, 2021 * 12 + 11), [])


def test_seasons_come_from_complete_years(spark):
    rows = [("1", "10", "Active", "Tram", str(m), "2022", 90.0 if m == 12 else 10.0) for m in range(1, 13)]
    rows += [("1", "10", "Active", "Tram", str(m), "2023", 5.0) for m in range(1, 12)]
    merged = spark.createDataFrame([(*r, None, None, None, "DO", None) for r in rows], SCHEMA)
    expect(an.seasonal_profile_by_mode(merged), [("Tram", m, 0.45 if m == 12 else 0.05, 1) for m in range(1, 13)])
