"""Questions asked of the merged monthly measures: totals, trends, shares and reporting health.

All take the merged table (text ``month``/``year``, as the sheets spell them) and count rows as
they stand, so key fan-out from repeated services is reflected, as it would be in the star.  A
service is ``(ntd_id, mode, tos, 3_mode)``.  Sums skip nulls and are null when all inputs are.
Windows are partitioned by a service or a small label set, never over the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.sheets import spread

SERVICE = ("ntd_id", "mode", "tos", "3_mode")


def _svc() -> list[Column]:
    return [F.col(f"`{c}`") for c in SERVICE]


def gather_services(merged: DataFrame) -> DataFrame:
    """The rows dealt out by service, each service in one partition."""
    return spread(merged, [f"`{c}`" for c in SERVICE])


def with_period(merged: DataFrame) -> DataFrame:
    """Integer ``month`` and ``year`` and ``period = year * 12 + month - 1`` for calendar arithmetic."""
    m = F.col("month").try_cast("int")
    y = F.col("year").try_cast("int")
    return merged.withColumn("month", m).withColumn("year", y).withColumn("period", y * 12 + m - 1)


def _period_year(p: Column) -> Column:
    return F.floor(p / 12).cast("int")


def _period_month(p: Column) -> Column:
    return (F.pmod(p, F.lit(12)) + 1).cast("int")


def service_coverage(merged: DataFrame) -> DataFrame:
    """First and last month with trips per service, and the months without trips in between."""
    df = with_period(merged)
    reported = F.when(F.col("UPT").isNotNull(), F.col("period"))
    agg = df.groupBy(*_svc()).agg(
        F.min(reported).alias("first"),
        F.max(reported).alias("last"),
        F.count_distinct(reported).alias("reported"),
    )
    gaps = F.coalesce(F.col("last") - F.col("first") + 1 - F.col("reported"), F.lit(0)).cast("long")
    return agg.select(
        *_svc(),
        _period_year(F.col("first")).alias("first_year"),
        _period_month(F.col("first")).alias("first_month"),
        _period_year(F.col("last")).alias("last_year"),
        _period_month(F.col("last")).alias("last_month"),
        gaps.alias("gaps"),
    )


def calendar_year_totals(merged: DataFrame) -> DataFrame:
    """Yearly trips and revenue miles per service, and how many months reported trips."""
    df = with_period(merged)
    return df.groupBy(*_svc(), "year").agg(
        F.sum("UPT").alias("upt"),
        F.sum("VRM").alias("vrm"),
        F.count_distinct(F.when(F.col("UPT").isNotNull(), F.col("month"))).alias("months_reported"),
    )


def industry_totals_rollup(merged: DataFrame) -> DataFrame:
    """Monthly totals per (mode, tos), per mode, and overall; VOMS is a peak and is not summed."""
    by_codes = with_period(merged).groupBy("year", "month", "mode", "tos").agg(*[F.sum(m).alias(m) for m in ("UPT", "VRM", "VRH")])
    g = by_codes.groupingSets(
        [["year", "month", "mode", "tos"], ["year", "month", "mode"], ["year", "month"]],
        "year",
        "month",
        "mode",
        "tos",
    ).agg(
        F.sum("UPT").alias("upt"),
        F.sum("VRM").alias("vrm"),
        F.sum("VRH").alias("vrh"),
        (F.lit(2) - F.grouping("mode") - F.grouping("tos")).cast("int").alias("level"),
    )
    level = F.col("level")
    return g.select("year", "month", "mode", "tos", level.alias("level"), "upt", "vrm", "vrh")


def monthly_service_upt(merged: DataFrame) -> DataFrame:
    """Trips per service and month, repeated service-month rows summed first."""
    df = with_period(merged)
    return df.groupBy(*_svc(), "year", "month", "period").agg(F.sum("UPT").alias("upt"))


def rolling_12_month_upt(merged: DataFrame) -> DataFrame:
    """Per service and month present, trips over that month and the eleven before it."""
    monthly = monthly_service_upt(merged)
    w = Window.partitionBy(*_svc()).orderBy("period").rangeBetween(-11, 0)
    return monthly.select(
        *_svc(),
        "year",
        "month",
        F.sum("upt").over(w).alias("upt_12m"),
        F.count("upt").over(w).alias("months_in_window"),
    )


def yoy_change_by_mode(merged: DataFrame) -> DataFrame:
    """Monthly trips per mode against the same month a year before."""
    df = with_period(merged)
    cur = df.groupBy("mode", "year", "month", "period").agg(F.sum("UPT").alias("upt"))
    year_before = Window.partitionBy("mode").orderBy("period").rangeBetween(-12, -12)
    j = cur.withColumn("upt_prev", F.when(F.col("period").isNotNull(), F.max("upt").over(year_before)))
    change = F.when(F.col("upt_prev") != 0, F.col("upt") / F.col("upt_prev") - 1)
    return j.select("mode", "year", "month", "upt", "upt_prev", change.alias("change"))


def top_agencies_by_upt(merged: DataFrame, k: int = 10) -> DataFrame:
    """The k agencies with the most trips each year; ties go to the smaller id.

    Spark limits each year's window to k rows on the map side before the shuffle.
    """
    df = with_period(merged)
    sums = df.groupBy("year", "ntd_id").agg(F.sum("UPT").alias("upt")).where(F.col("upt").isNotNull())
    w = Window.partitionBy("year").orderBy(F.col("upt").desc(), F.col("ntd_id").asc())
    ranked = sums.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("year", "rank", "ntd_id", "upt")


def uza_upt_share(merged: DataFrame) -> DataFrame:
    """Each urbanized area's share of the year's trips across all areas."""
    df = with_period(merged)
    per = df.groupBy("year", "uace_cd").agg(F.sum("UPT").alias("upt"))
    j = per.withColumn("total", F.sum("upt").over(Window.partitionBy("year")))
    share = F.when(F.col("total") != 0, F.col("upt") / F.col("total"))
    return j.select("year", "uace_cd", "upt", share.alias("share"))


def service_productivity(merged: DataFrame) -> DataFrame:
    """Trips per revenue hour and per revenue mile by mode and year, over fully reported rows."""
    df = with_period(merged).where(F.col("UPT").isNotNull() & F.col("VRM").isNotNull() & F.col("VRH").isNotNull())
    g = df.groupBy("mode", "year").agg(F.sum("UPT").alias("upt"), F.sum("VRM").alias("vrm"), F.sum("VRH").alias("vrh"))
    return g.select(
        "mode",
        "year",
        "upt",
        "vrm",
        "vrh",
        F.when(F.col("vrh") != 0, F.col("upt") / F.col("vrh")).alias("upt_per_vrh"),
        F.when(F.col("vrm") != 0, F.col("upt") / F.col("vrm")).alias("upt_per_vrm"),
    )


def peak_vehicles_by_agency_year(merged: DataFrame) -> DataFrame:
    """Largest monthly sum of peak vehicles over an agency's services, and its first month."""
    df = with_period(merged)
    monthly = df.groupBy("ntd_id", "year", "month").agg(F.sum("VOMS").alias("voms")).where(F.col("voms").isNotNull())
    best = monthly.groupBy("ntd_id", "year").agg(F.max(F.struct(F.col("voms"), (-F.col("month")).alias("neg_month"))).alias("b"))
    return best.select("ntd_id", "year", F.col("b.voms").alias("peak_voms"), (-F.col("b.neg_month")).cast("int").alias("peak_month"))


def recovery_vs_baseline_year(merged: DataFrame, baseline_year: int = 2019) -> DataFrame:
    """Trips per mode and month after the baseline year, as a ratio to the same baseline month."""
    df = with_period(merged)
    per = df.groupBy("mode", "year", "month").agg(F.sum("UPT").alias("upt"))
    in_baseline = F.max(F.when(F.col("year") == baseline_year, F.col("upt"))).over(Window.partitionBy("mode", "month"))
    j = per.withColumn("base", in_baseline).where(F.col("year") > baseline_year)
    return j.select("mode", "year", "month", F.when(F.col("base") != 0, F.col("upt") / F.col("base")).alias("ratio"))


def seasonal_profile_by_mode(merged: DataFrame) -> DataFrame:
    """Mean share of a complete year's trips that falls in each calendar month, by mode."""
    df = with_period(merged)
    per = df.groupBy("mode", "year", "month").agg(F.sum("UPT").alias("upt"))
    of_year = Window.partitionBy("mode", "year")
    reported = F.count_if(F.col("upt").isNotNull() & F.col("month").between(1, 12)).over(of_year)
    j = per.withColumn("months", reported).withColumn("total", F.sum("upt").over(of_year)).where("months = 12 and total > 0")
    return j.groupBy("mode", "month").agg(
        F.avg(F.col("upt") / F.col("total")).alias("share"), F.count_distinct("year").alias("years")
    )


def reporting_completeness(merged: DataFrame) -> DataFrame:
    """Per month, active services and how many of them reported trips."""
    df = with_period(merged).where(F.col("status") == "Active")
    per = df.groupBy("year", "month", *_svc()).agg(F.max(F.col("UPT").isNotNull().cast("int")).alias("rep"))
    g = per.groupBy("year", "month").agg(F.count(F.lit(1)).alias("services"), F.sum("rep").cast("long").alias("reported"))
    return g.select("year", "month", "services", "reported", (F.col("reported") / F.col("services")).alias("share"))


def inactive_agencies_reporting(merged: DataFrame, last_period: int, window_months: int = 12) -> DataFrame:
    """Services marked Inactive with any value in the twelve months that end with ``last_period``."""
    df = with_period(merged)
    any_value = F.col("UPT").isNotNull() | F.col("VRM").isNotNull() | F.col("VRH").isNotNull() | F.col("VOMS").isNotNull()
    recent = df.where((F.col("status") == "Inactive") & any_value & (F.col("period") > last_period - window_months))
    return recent.groupBy(*_svc()).agg(F.count_distinct("period").alias("months"))
