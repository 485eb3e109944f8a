import datetime as dt

from tidemark.sources import pages as pg

PAGE_SCHEMA = "page_id long, url string, fetched_at timestamp, html string"


def test_anchors_skip_comments_scripts_and_close_unclosed_anchors():
    html = (
        "<html><body><!-- <a href='c.xlsx'>commented</a> -->"
        "<script>var s = '<a href=\"s.xlsx\">x</a>';</script>"
        "<A HREF='one.xlsx'>  May\t<b>2024</b> </A>"
        "<a>no href</a>"
        "<p><a href='open.xlsx'>left open<p>after</body></html>"
    )
    got = pg.parse_anchors(html)
    assert got[0] == ("one.xlsx", "May2024")
    assert got[1] == (None, "no href")
    assert got[2][0] == "open.xlsx"
    assert len(got) == 3


def test_release_links_rules(spark):
    t = dt.datetime(2024, 6, 1)
    pages = spark.createDataFrame(
        [
            (1, "u1", t, "<a href='a.XLSX'>Big</a><a href='b.xlsx?v=2'>q</a><a href='/c.xlsx'>Août 2024 report</a>"),
            (2, "u2", t, "<a href='x.pdf'>pdf</a>"),
            (3, "u3", t, None),
            (4, "u4", t, "<a href='d.xlsx'>Report 202415</a><a href='e.xlsx'>later</a>"),
            (5, "u5", t, "<a href='f.xlsx'>no period</a>"),
        ],
        PAGE_SCHEMA,
    )
    links = {r.page_id: r for r in pg.release_links(pages).collect()}
    assert set(links) == {1, 4, 5}
    assert links[1].file_url == "https://www.transit.dot.gov//c.xlsx"
    assert links[1].month_year == "Août 2024"
    assert links[4].month_year == "Report 2024"
    assert links[4].file_name == "Report 202415"
    assert links[5].month_year == ""
    missing = {r.page_id: r.reason for r in pg.pages_without_release_link(pages).collect()}
    assert missing == {2: "no xlsx link", 3: "no html"}


def test_latest_release_per_url_breaks_ties_by_page_id(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    pages = spark.createDataFrame(
        [
            (1, "u", t1, "<a href='old.xlsx'>January 2024</a>"),
            (2, "u", t2, "<a href='new.xlsx'>February 2024</a>"),
            (3, "u", t2, "<a href='x.pdf'>none</a>"),
            (4, "v", t1, "<a href='v.xlsx'>March 2024</a>"),
        ],
        PAGE_SCHEMA,
    )
    got = {r.url: r for r in pg.latest_release_per_url(pages).collect()}
    assert got["u"].page_id == 3 and got["u"].file_url is None
    assert got["v"].file_url.endswith("v.xlsx")
