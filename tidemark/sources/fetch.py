"""Fetching URLs on executors and landing workbook bytes as a table keyed by URL.

A fetch has side effects and Spark may run a task twice, so fetched bytes are written to a
landing table before anything reads them.  Each URL is fetched once per run, with a timeout;
failures are kept as rows with an ``error`` instead of failing the job.  The transport is a
parameter, so callers can plug in their own client (or a ``file:`` reader in tests).

Hosts aren't pressed: all URLs of a host are fetched by one task, with a pause between any two, while other
hosts take their turns.  So a host with very many URLs takes as long as its pauses, on a cluster of any size.
"""

from __future__ import annotations

import socket
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources import pages as pg
from tidemark.sources.tables import pin, read_if_present

FETCH_SCHEMA = "url string, content binary, error string, fetched_at timestamp"

Transport = Callable[[str, float], bytes]


def urllib_transport(url: str, timeout: float) -> bytes:
    """GET ``url`` with a timeout; a non-2xx status raises."""
    with urllib.request.urlopen(url, timeout=timeout) as resp:
        status = getattr(resp, "status", 200) or 200
        if not 200 <= status < 300:
            raise OSError(f"HTTP {status}")
        return resp.read()


def has_no_host(error: Exception | None) -> bool:
    """Whether the request never got to a host, because there is none of that name."""
    return isinstance(error, urllib.error.URLError) and isinstance(error.reason, socket.gaierror)


def worth_retrying(error: Exception) -> bool:
    """Whether a request may succeed later: a lost connection, a timeout or a busy server, but not a missing page."""
    if isinstance(error, urllib.error.HTTPError):
        return error.code == 429 or error.code >= 500
    return isinstance(error, (ConnectionError, TimeoutError, urllib.error.URLError)) and not has_no_host(error)


def _fetcher(transport: Transport, timeout: float, pause: float, attempts: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        free: dict[str, float] = {}  # when each host may be asked again
        for pdf in batches:
            for url, host in zip(pdf["url"], pdf["host"]):
                content = error = None
                for attempt in range(attempts):
                    time.sleep(max(0.0, free.get(host, 0.0) - time.monotonic()))
                    try:
                        content, error = transport(url, timeout), None
                    except Exception as exc:  # every failure becomes a row, never a failed task
                        error = exc
                    if not has_no_host(error):
                        free[host] = time.monotonic() + pause * (2**attempt if error else 1)
                    if error is None or not worth_retrying(error):
                        break
                text = f"{type(error).__name__}: {error}" if error else None
                # one download at a time, so that a task never holds more
                yield pd.DataFrame({"url": [url], "content": [content], "error": [text], "fetched_at": [pd.Timestamp.now(tz="UTC")]})

    return run


def fetch_pages(
    urls: DataFrame,
    transport: Transport = urllib_transport,
    timeout: float = 30.0,
    partitions: int | None = None,
    pause: float = 0.5,
    attempts: int = 3,
) -> DataFrame:
    """Fetch each distinct non-null ``url`` once: ``url, content, error, fetched_at``.

    Hosts are spread over ``partitions`` tasks (default: the session's parallelism).  Between two requests to
    a host lie ``pause`` seconds or more.  Failures that may pass are tried up to ``attempts`` times, each time
    after twice the wait.
    """
    spark = urls.sparkSession
    n = partitions or spark.sparkContext.defaultParallelism
    host = F.lower(F.regexp_extract("url", r"^[^:/?#]+://([^/?#]*)", 1))
    distinct = urls.select("url").where(F.col("url").isNotNull()).distinct().withColumn("host", host)
    # hosts take turns, so that one's pause is spent on the others
    turn = F.row_number().over(Window.partitionBy("host").orderBy("url"))
    dealt = distinct.withColumn("turn", turn).repartition(n, "host").sortWithinPartitions("turn", "host").drop("turn")
    return dealt.mapInPandas(_fetcher(transport, timeout, pause, attempts), FETCH_SCHEMA)


def land_workbooks(
    links: DataFrame,
    landing_path: str,
    transport: Transport = urllib_transport,
    timeout: float = 60.0,
) -> DataFrame:
    """Download each distinct ``file_url`` once and write ``(url, content, length, error, fetched_at)``.

    The landing table is overwritten at ``landing_path`` and read back, so later steps see the
    stored bytes and never refetch.
    """
    fetched = fetch_pages(links.select(F.col("file_url").alias("url")), transport, timeout)
    landed = fetched.select("url", "content", F.length("content").cast("long").alias("length"), "error", "fetched_at")
    landed.write.mode("overwrite").parquet(landing_path)
    return links.sparkSession.read.parquet(landing_path)


def land_changed(
    links: DataFrame, landing_path: str, staging_path: str, transport: Transport = urllib_transport, timeout: float = 60.0, **politeness
) -> DataFrame:
    """Download each distinct ``file_url`` and add to the landing table what isn't stored there yet; returns what was added.

    A file is stored again only if its bytes have changed since the last time it was stored, by digest.  So a
    stream over the landing table sees each version once.  Downloads, failures included, lie in ``staging_path``.
    """
    fetched = pin(fetch_pages(links.select(F.col("file_url").alias("url")), transport, timeout, **politeness), staging_path)
    new = fetched.where("error is null").select("url", "content", F.length("content").cast("long").alias("length"), F.sha2("content", 256).alias("digest"), "fetched_at")
    stored = read_if_present(links.sparkSession, landing_path)
    if stored is not None:
        last = stored.groupBy("url").agg(F.max_by("digest", "fetched_at").alias("digest"))
        new = new.join(last, ["url", "digest"], "left_anti")
    added = pin(new, f"{staging_path}-new")
    added.write.mode("append").parquet(landing_path)
    return added


def discover_and_land(
    pages: DataFrame,
    landing_path: str,
    transport: Transport = urllib_transport,
    timeout: float = 60.0,
) -> DataFrame:
    """Listing pages -> first workbook link per page -> landed workbook bytes, keyed by URL."""
    return land_workbooks(pg.release_links(pages), landing_path, transport, timeout)
