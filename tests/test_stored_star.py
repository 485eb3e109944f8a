"""The star schema of a small release, from sheet rows to stored tables."""

import pytest
from conftest import SHEET_ROW_SCHEMA, sheet

from tidemark.operators import merge, star

MONTHS = ["12/2022", "1/2023"]
FULL, SMALL = "Full Reporter: Operating", "Small Systems Reporter"
ALPHA = ["1", "A001", "Alpha Transit", "Active", FULL, "901", "Northport"]
BUS = ALPHA + ["MB", "Bus", "DO"]
RAIL = ALPHA + ["YR", "Rail", "PT"]
BETA = ["20002", None, "Beta Lines", "Inactive", SMALL, "63000", "Southvale", "DR", None, "TN"]
RURAL = ["30003", "C003", "Gamma Rural", "Active", "Building Reporter", None, None, "MB", "Bus", "DO"]
TOTAL = [None] * 9 + ["Total"]

DIMENSIONS = {
    "agency": {(1, "Alpha Transit"), (20002, "Beta Lines")},
    "status": {(1, "Active"), (2, "Inactive")},
    "reporter_type": {(1, FULL), (2, SMALL)},
    "urbanized_area": {(901, "Northport"), (63000, "Southvale")},
    "mode": {(1, "Bus"), (2, "Unknown"), (3, "Demand Response")},
    "type_of_service": {(1, "Direct Operations"), (2, "Purchased Transportation"), (3, "Unknown")},
}
FACT = {
    (1, 1, 1, 901, 1, 1, 12, 2022, 100.0, 1000.0, 200.0, 1.0),
    (1, 1, 1, 901, 1, 1, 1, 2023, 110.0, 1100.0, 220.0, 1.0),
    (1, 1, 1, 901, 2, 2, 12, 2022, 20.0, 200.0, None, 1.0),
    (1, 1, 1, 901, 2, 2, 1, 2023, None, None, None, 1.0),
    (20002, 2, 2, 63000, 3, 3, 12, 2022, 0.0, 0.0, 0.0, 1.0),
    (20002, 2, 2, 63000, 3, 3, 1, 2023, 7.0, 70.0, 14.0, 1.0),
}


def release(spark, more=(), path="r"):
    """The four sheets; ``more`` rows are added to each of them."""
    trips = [(BUS, 100, 110), (RAIL, 20, None), (BETA, 0, 7), (RURAL, 5, 6), (TOTAL, 125, 123)]
    rows = []
    for name, factor in {"UPT": 1, "VRM": 10, "VRH": 2, "VOMS": 0}.items():
        part = [r for r in trips if name != "VRH" or r[0] is not RAIL]
        values = [ids + [None if v is None and factor else str(v * factor if factor else 1) for v in vs] for ids, *vs in part]
        rows += sheet(path, name, MONTHS, values + [list(r) for r in more])
    return spark.createDataFrame(rows, SHEET_ROW_SCHEMA)


def tuples(df):
    return {tuple(r) for r in df.collect()}


def stored(spark, database):
    return {name: tuples(spark.table(f"{database}.{name}")) for name in star.STAR_TABLES}


def test_dimensions_and_fact_have_the_expected_rows(spark):
    for partitions in (1, 7):  # ids don't depend on how the rows are dealt
        rows = release(spark).repartition(partitions)
        dims = star.dimensions(star.first_rows(rows))
        assert {name: tuples(df) for name, df in dims.items()} == DIMENSIONS
        fact = star.key_fact(merge.merge_sheets(rows), dims)
        assert fact.columns == list(star.FACT_COLUMNS)
        assert tuples(fact) == FACT and fact.count() == len(FACT)
    view = star.star_view(fact, dims).where("ntd_id = 20002 and year = 2023").collect()
    assert [tuple(r)[-6:] for r in view] == [("Beta Lines", "Inactive", SMALL, "Southvale", "Demand Response", "Unknown")]


REFUSED = {
    "a repeated service": BUS + ["1", "2"],
    "no status": [*BETA[:3], None, *BETA[4:7], "MB", None, "DO", "1", "2"],
    "an agency with two names": ["1", "A001", "Alpha Transit Inc", *BUS[3:7], "FB", "Ferry", "DO", "1", "2"],
}
