import datetime as dt

from conftest import sheet

from tidemark.operators import successors


MERGED_SCHEMA = "ntd_id string, mode string, year string, month string, mode_code string, UPT double, VRM double, VRH double, VOMS double"


def test_final_successor_chains_cycles_and_forks(spark, work_dir):
    links = spark.createDataFrame(
        [
            (1, 2, 2010, 1), (2, 3, 2012, 1), (3, 4, 2015, 1), (1, 2, 2010, 1),  # chain with a repeated row
            (10, 11, 2010, 1), (11, 10, 2010, 1),  # cycle
            (20, 21, 2010, 1), (20, 22, 2010, 1),  # fork
            (30, 20, 2010, 1),  # runs into the fork
        ],
        "predecessor_ntd_id long, successor_ntd_id long, first_year int, first_month int",
    )
    got = {r.ntd_id: (r.final_ntd_id, r.hops) for r in successors.final_successor(links, work_dir).collect()}
    assert got[1] == (4, 3) and got[2] == (4, 2) and got[3] == (4, 1)
    assert got[10] == (None, None) and got[11] == (None, None)
    assert got[20] == (None, None) and got[30] == (None, None)
