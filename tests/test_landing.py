"""From listing pages to stored files and tables, without a network."""

import time
import urllib.error

import pytest
from conftest import HEADER
from test_stored_star import BUS, MONTHS
from test_workbooks import make_workbook

from tidemark.plans import ingest
from tidemark.sources import fetch
from tidemark.sources import workbooks as wb


@pytest.fixture
def transport():
    """Stands in for the network; the bodies are made up for the test."""

    def get(url, timeout):
        if "missing" in url:
            raise OSError("HTTP 404")
        return f"body of {url}".encode()

    return get


def workbook(*rows):
    cell = lambda text: "<c/>" if text is None else f'<c t="inlineStr"><is><t>{text}</t></is></c>'
    body = "".join(f"<row>{''.join(map(cell, row))}</row>" for row in [HEADER + MONTHS, *rows])
    return make_workbook(dict.fromkeys(("UPT", "VRM", "VRH", "VOMS"), body), [])


def test_each_url_is_fetched_once_and_failures_are_rows(spark, transport):
    urls = spark.createDataFrame([("u/a",), ("u/a",), ("u/missing",), (None,)], "url string")
    found = {r.url: (r.content and bytes(r.content), r.error) for r in fetch.fetch_pages(urls, transport).collect()}
    assert found == {"u/a": (b"body of u/a", None), "u/missing": (None, "OSError: HTTP 404")}


def test_linked_workbooks_are_stored_by_url(spark, work_dir, transport):
    html = '<a href="{0}.pdf">no</a><a href="{0}.xlsx">May 2023</a><a href="later.xlsx">x</a>'
    pages = [(1, "p1", html.format("a")), (2, "p2", html.format("missing")), (3, "p3", html.format("a")), (4, "p4", None)]
    landed = fetch.discover_and_land(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{work_dir}/landed", transport)
    found = {r.url.rsplit("/", 1)[1]: (r.content and bytes(r.content)[:7], r.length, r.error) for r in landed.collect()}
    assert landed.count() == 2
    assert found["a.xlsx"][0] == b"body of" and found["a.xlsx"][2] is None
    assert found["missing.xlsx"] == (None, None, "OSError: HTTP 404")


def test_a_damaged_sheet_is_reported_and_the_other_files_go_on(spark):
    good = workbook(BUS + ["1", "2"])
    # Made up for the test: a sheet that ends in the middle of a row.
    damaged = make_workbook({"UPT": "<row><c>", "VRM": "", "VRH": "", "VOMS": ""}, [])
    files = spark.createDataFrame([("good", good), ("damaged", damaged)], "path string, content binary")
    assert {r.file_path for r in wb.scan_workbooks(files).collect()} == {"good"}
    assert [tuple(r) for r in wb.workbook_quarantine(files).collect()] == [("damaged", "unreadable", None)]


def test_newest_links_are_loaded_and_bad_bodies_set_aside(spark, work_dir):
    links = spark.createDataFrame([("u/a",), ("u/a",), ("u/page",), ("u/missing",), (None,)], "file_url string")
    good = workbook(BUS + ["1", "2"])
    bodies = spark.createDataFrame([("u/a", good), ("u/a", good), ("u/page", b"<html>"), ("u/old", good)], "url string, content binary")
    fact = ingest.listing_to_warehouse(spark, links, bodies, database="from_listing", root=work_dir, run_dir=f"{work_dir}/run")
    assert sorted((r.ntd_id, r.year, r.UPT, r.VOMS) for r in fact.collect()) == [(1, 2022, 1.0, 1.0), (1, 2023, 2.0, 2.0)]
    assert spark.table("from_listing.AgencyModeMonth").count() == 2
    stored = {r.url: r.error for r in spark.read.parquet(f"{work_dir}/run/bodies").collect()}
    assert stored == {"u/a": None, "u/page": None, "u/missing": "not fetched"}
    assert [r.path for r in spark.read.parquet(f"{work_dir}/run/quarantine").collect()] == ["u/page"]


def test_workbook_rows_are_held_against_stored_rows(spark, work_dir):
    files = spark.createDataFrame([("x/2024-05/f.xlsx", workbook(BUS + ["1", "2.0"], BUS + ["1", None]))], "path string, content binary")
    rows = [("y/2024-05/g.xlsx", "UPT", 1, BUS + ["1.0", "2"]), ("y/2024-05/g.xlsx", "UPT", 2, BUS + ["1"]), ("y/2024-04/g.xlsx", "UPT", 1, BUS + ["1", "2"])]
    stored = spark.createDataFrame([*rows, ("y/2024-05/h.xlsx", "UPT", 3, BUS + ["1", None])], "file_path string, sheet string, row_idx long, cells array<string>")
    found = ingest.rows_against_sheets(files, stored, f"{work_dir}/quarantine").collect()
    assert sorted((r.sheet, r.row_idx, r.counterparts, r.matching) for r in found if r.sheet == "UPT") == [("UPT", 1, 3, 1), ("UPT", 2, 3, 2)]
    assert {(r.counterparts, r.matching) for r in found if r.sheet != "UPT"} == {(0, 0)}


def test_hosts_are_not_pressed_and_passing_failures_tried_again(spark, work_dir):
    def transport(url, timeout):
        with open(f"{work_dir}/{url.split('/')[2]}", "a") as log:
            log.write(f"{time.monotonic()}\n")
        with open(f"{work_dir}/{url.split('/')[2]}") as log:
            asked = len(log.readlines())
        if "flaky" in url and asked < 3:
            raise ConnectionResetError("try again")
        if "missing" in url:
            raise urllib.error.HTTPError(url, 404, "Not Found", None, None)
        return b"body"

    urls = [(f"http://{host}/{i}",) for host in ("one", "two", "three") for i in range(4)] + [("http://flaky/1",), ("http://missing/1",)]
    found = {r.url: r.error for r in fetch.fetch_pages(spark.createDataFrame(urls, "url string"), transport, partitions=2, pause=0.2).collect()}
    assert {u for u, error in found.items() if error} == {"http://missing/1"} and len(found) == len(urls)
    times = {host: [float(t) for t in open(f"{work_dir}/{host}")] for host in ("one", "two", "three", "flaky", "missing")}
    assert len(times["flaky"]) == 3 and len(times["missing"]) == 1
    assert all(b - a >= 0.2 for asked in times.values() for a, b in zip(asked, asked[1:]))


def test_unchanged_files_are_stored_once(spark, work_dir):
    links = spark.createDataFrame([("u/a",), ("u/b",), ("u/missing",)], "file_url string")

    def added(run, bodies):
        def transport(url, timeout):
            return bodies[url]

        landed = fetch.land_changed(links, f"{work_dir}/landed", f"{work_dir}/run-{run}", transport, pause=0)
        return {(r.url, bytes(r.content)) for r in landed.collect()}

    assert added(1, {"u/a": b"1", "u/b": b"1"}) == {("u/a", b"1"), ("u/b", b"1")}
    assert added(2, {"u/a": b"1", "u/b": b"2"}) == {("u/b", b"2")}
    assert added(3, {"u/a": b"1", "u/b": b"1"}) == {("u/b", b"1")}  # changed back
    assert added(4, {"u/a": b"1", "u/b": b"1"}) == set()
    assert spark.read.parquet(f"{work_dir}/landed").count() == 4
