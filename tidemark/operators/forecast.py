"""Forecasts of monthly trips, and how good such forecasts would have been a year ago.

A service's forecast is its recent level, times the season, times a little of the industry's growth.  The season and the
growth are those of all services together, since a single one is too noisy; just a dozen numbers for each leave the
cluster.  A service is one row with all its months, so nothing is joined by month; these rows are written once, since
every one of the numbers is taken from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators import sheets as sh
from tidemark.operators.services import SERVICE, first_labels, service_series
from tidemark.sources.tables import new_run_dir, pin

HORIZON = 12
LEAST_VALUES = 24
#: Last values that make up a service's level, and the years from which the season is taken.
RECENT, SEASON_YEARS = 4, 10
#: How much of the last year's growth is expected to go on.
GROWTH_KEPT = 0.3


def season(series: DataFrame, until: int) -> list[float]:
    """For each calendar month, the usual ratio of a figure to its service's mean, up to the month ``until``."""
    known = F.filter("points", lambda p: p["t"] <= until)
    mean = F.aggregate(known, F.lit(0.0), lambda total, p: total + p["v"]) / F.size(known)
    recent = F.filter(known, lambda p: p["t"] > until - 12 * SEASON_YEARS)
    # the mean is taken before the months are expanded, not again for each of them
    means = series.where(F.size(known) > 0).select(mean.alias("mean"), recent.alias("recent")).where("mean > 0")
    ratios = means.select("mean", F.inline("recent"))
    by_month = ratios.groupBy("t").agg(F.avg(F.col("v") / F.col("mean")).alias("ratio")).groupBy((F.col("t") % 12).alias("month")).agg(F.avg("ratio").alias("ratio"))
    found = {r.month: r.ratio for r in by_month.collect() if r.ratio > 0}
    middle = sum(found.values()) / len(found) if found else 1.0
    return [found.get(m, middle) / middle for m in range(12)]


def growth(series: DataFrame, until: int) -> float:
    """The last year's trips over those of the year before, among services and months that have both."""
    last_years = F.map_from_entries(F.filter("points", lambda p: (p["t"] > until - 24) & (p["t"] <= until))).alias("at")
    months = series.select(last_years).select("at", F.explode(F.sequence(F.lit(until - 11), F.lit(until))).alias("t"))
    both = months.select(F.try_element_at("at", "t").alias("now"), F.try_element_at("at", F.col("t") - 12).alias("then")).where("now is not null and then is not null")
    now, then = both.agg(F.sum("now"), F.sum("then")).first()
    return now / then if now and then and now > 0 and then > 0 else 1.0


def outlook(series: DataFrame, until: int, kind: str) -> tuple[Column, list[Column]]:
    """A service's level and the ``HORIZON`` months after ``until`` with what it is multiplied by, from figures up to then only."""
    ratios = season(series, until)
    seasons = F.array(*[F.lit(s) for s in ratios])
    last = F.reverse(F.filter("points", lambda p: p["t"] <= until))
    last = F.transform(F.slice(last, 1, RECENT), lambda p: p["v"] / F.get(seasons, p["t"] % 12))
    level = F.aggregate(last, F.lit(0.0), lambda total, v: total + v) / F.size(last)
    yearly = growth(series, until) ** GROWTH_KEPT
    # the level stands for the middle of the months that it comes from
    years = lambda t: (t - until + (RECENT - 1) / 2) / 12
    month = lambda t: F.struct(F.lit(t).alias("t"), F.lit(kind).alias("kind"), F.lit(ratios[t % 12]).alias("season"), F.lit(yearly ** years(t)).alias("trend"))
    return level.alias(kind), [month(t) for t in range(until + 1, until + HORIZON + 1)]


def ridership_forecast(sheet_rows: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Two dozen rows for each active service: ``backtest`` for the last twelve months and ``forecast`` for the next.

    Services with fewer than ``LEAST_VALUES`` figures before the last twelve months have none.  The services' figures
    are written to ``work_dir`` (default: a new folder of the shared checkpoint location).
    """
    last = sh.last_period(sheet_rows.where("sheet = 'UPT'"))
    active = first_labels(sheet_rows, ["status"]).where("status = 'Active'")
    points = F.transform(F.arrays_zip("period", "value"), lambda p: F.struct((p["period"]["year"] * 12 + p["period"]["month"] - 1).alias("t"), p["value"].alias("v")))
    series = service_series(sheet_rows).select(*SERVICE, F.sort_array(F.filter(points, lambda p: p["v"].isNotNull())).alias("points"))
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"a.{c}")) for c in SERVICE]
    series = series.alias("s").join(active.alias("a"), same, "left_semi")
    series = pin(series, f"{work_dir or new_run_dir(sheet_rows.sparkSession, prefix='forecast')}/series")
    series = series.where(F.size(F.filter("points", lambda p: p["t"] <= last - HORIZON)) >= LEAST_VALUES)
    (backtest, past), (forecast, ahead) = outlook(series, last - HORIZON, "backtest"), outlook(series, last, "forecast")
    actual = F.map_from_entries(F.filter("points", lambda p: p["t"] > last - HORIZON)).alias("actual")
    # what is taken from all months of a service comes before its rows are multiplied, not again for each of them
    rows = series.select(*SERVICE, actual, backtest, forecast).select("*", F.inline(F.array(*past, *ahead)))
    level = F.when(F.col("kind") == "backtest", F.col("backtest")).otherwise(F.col("forecast"))
    predicted = F.greatest(F.lit(0.0), level * F.col("season") * F.col("trend")).alias("predicted")
    return rows.select(*SERVICE, F.floor(F.col("t") / 12).cast("int").alias("year"), (F.col("t") % 12 + 1).cast("int").alias("month"), "kind", F.try_element_at("actual", "t").alias("actual"), predicted)
