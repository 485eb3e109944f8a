"""Series of services, comparable history, repaired stars and forecasts, on made-up rows."""

import math

from conftest import SHEET_ROW_SCHEMA, sheet
from test_stored_star import tuples

from tidemark.operators import forecast, successors

MONTHS = ["12/2022", "1/2023"]
FULL = "Full Reporter: Operating"


def ids(agency, mode, tos="DO", name="Alpha", status="Active", kind=FULL, area="901", area_name="Northport"):
    return [agency, None, name, status, kind, area, area_name, mode, None, tos]


def sheets(spark, rows, months=MONTHS, only=("UPT", "VRM", "VRH", "VOMS")):
    return spark.createDataFrame([r for name in only for r in sheet("r", name, months, rows)], SHEET_ROW_SCHEMA)


def test_history_as_if_mergers_and_codes_had_always_held(spark, work_dir):
    rows = sheets(spark, [ids("1", "mo ") + ["10", None], ids("2", "MG") + ["1", None], ids("3", "DT", "PT") + ["5", "6"], ids("3", "DR") + [None, "1"], ids("2", None) + ["4", "4"]])
    links = spark.createDataFrame([(1, 2, 2023, 1)], "predecessor_ntd_id long, successor_ntd_id long, first_year int, first_month int")
    factors = spark.createDataFrame([(1, "mo ", "UPT", 2.0, 2023, 1, None), (2, "MG", "VRM", 9.0, 2024, 1, None)], "ntd_id long, mode string, measure string, factor double, before_year int, before_month int, note string")
    found = successors.comparable_history(rows, factors, successors.final_successor(links, work_dir))
    assert tuples(found) == {(2, "MG", 2022, 12, 21.0, 2), (2, "MG", 2023, 1, None, 0), (3, "DR", 2022, 12, 5.0, 1), (3, "DR", 2023, 1, 7.0, 1), (2, None, 2022, 12, 4.0, 1), (2, None, 2023, 1, 4.0, 1)}


def test_forecasts_follow_level_and_season_and_look_only_back(spark):
    months = [f"{m}/{y}" for y in (2020, 2021, 2022, 2023) for m in range(1, 13)]
    seasonal = lambda level, t: level * (1 + 0.3 * math.sin(t * math.pi / 6))
    steady = [ids(str(a), "MB") + [str(seasonal(100 * a, t)) for t in range(48)] for a in (1, 2, 3)]
    short = ids("4", "MB") + [None] * 13 + ["5"] * 35
    gone = ids("5", "MB", status="Inactive") + ["5"] * 48
    found = forecast.ridership_forecast(sheets(spark, [*steady, short, gone], months, ["UPT"])).collect()
    assert len(found) == 3 * 24 and {r.ntd_id for r in found} == {1, 2, 3}
    for r in found:
        t = (r.year - 2020) * 12 + r.month - 1
        assert r.kind == ("backtest" if t < 48 else "forecast") and (r.actual is None) == (t >= 48)
        assert abs(r.predicted / seasonal(100 * r.ntd_id, t) - 1) < 0.02
    other = [row[:-12] + ["9999", None] * 6 for row in steady]
    again = forecast.ridership_forecast(sheets(spark, other, months, ["UPT"])).where("kind = 'backtest'").collect()
    key = lambda r: (r.ntd_id, r.year, r.month, round(r.predicted, 9))
    assert set(map(key, again)) == {key(r) for r in found if r.kind == "backtest"}
    assert forecast.ridership_forecast(spark.createDataFrame([], SHEET_ROW_SCHEMA)).count() == 0
