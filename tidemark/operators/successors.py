"""Agency mergers: each predecessor's final successor, and trips rolled up to it.

Chains are resolved by pointer jumping: every agency keeps a pointer and a hop count, and each
round replaces the pointer by its target's pointer, so a chain of length L resolves in about
log2(L) rounds of one join each, all distributed.  Each round's table is written to the session's
shared checkpoint folder, so the lineage stays one round long and a lost executor costs one round.
An agency with two different successors cannot be followed; a pointer that is still open after
more hops than there are agencies is on a cycle or runs into one.  Both resolve to null.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import ustrip
from tidemark.operators.reporting import apply_adjustment_factors, month_index, recode
from tidemark.operators.services import service_months
from tidemark.operators.sheets import spread
from tidemark.sources.tables import new_run_dir, pin

DONE, OPEN, STUCK = "done", "open", "stuck"


def successor_links(successors: DataFrame) -> DataFrame:
    """One row per predecessor: its single successor (null when it has two or more), hops 1, state."""
    edges = successors.select(
        F.col("predecessor_ntd_id").cast("long").alias("pred"), F.col("successor_ntd_id").cast("long").alias("succ")
    ).distinct()
    out = edges.groupBy("pred").agg(F.count(F.lit(1)).alias("n"), F.min("succ").alias("succ"))
    preds = out.select(F.col("pred").alias("p"))
    links = out.join(preds, out["succ"] == preds["p"], "left")
    state = (
        F.when(F.col("n") > 1, F.lit(STUCK)).when(F.col("p").isNull(), F.lit(DONE)).otherwise(F.lit(OPEN))
    )
    return links.select(
        "pred",
        F.when(F.col("n") == 1, F.col("succ")).alias("target"),
        F.lit(1).alias("hops"),
        state.alias("state"),
    )


def final_successor(successors: DataFrame, work_dir: str | None = None) -> DataFrame:
    """``ntd_id, final_ntd_id, hops`` for every predecessor; null for ambiguous or cyclic chains."""
    spark = successors.sparkSession
    work_dir = work_dir or new_run_dir(spark, prefix="successors")
    cur = pin(successor_links(successors), f"{work_dir}/round-0")
    agencies = cur.count()
    for i in count(1):  # hops double each time
        if cur.where((F.col("state") == OPEN) & (F.col("hops") <= agencies)).limit(1).count() == 0:
            break
        nxt = cur.select(
            F.col("pred").alias("n_pred"),
            F.col("target").alias("n_target"),
            F.col("hops").alias("n_hops"),
            F.col("state").alias("n_state"),
        )
        joined = cur.join(nxt, (F.col("state") == OPEN) & (F.col("target") == F.col("n_pred")), "left")
        advance = (F.col("state") == OPEN) & (F.col("hops") <= agencies)
        step = joined.select(
            "pred",
            F.when(advance, F.col("n_target")).otherwise(F.col("target")).alias("target"),
            F.when(advance, F.col("hops") + F.col("n_hops")).otherwise(F.col("hops")).alias("hops"),
            F.when(advance, F.col("n_state")).otherwise(F.col("state")).alias("state"),
        )
        cur = pin(step, f"{work_dir}/round-{i}")
    done = F.col("state") == DONE
    return cur.select(
        F.col("pred").alias("ntd_id"),
        F.when(done, F.col("target")).alias("final_ntd_id"),
        F.when(done, F.col("hops")).cast("int").alias("hops"),
    )


def agency_moves(successors: DataFrame, finals: DataFrame) -> DataFrame:
    """``merged``, ``final_ntd_id`` and ``from_month``: the agencies that merged, into which one, and since when."""
    first = successors.groupBy(F.col("predecessor_ntd_id").cast("long").alias("merged")).agg(
        F.min(month_index("first_year", "first_month")).alias("from_month")
    )
    return finals.where(F.col("final_ntd_id").isNotNull()).join(first, F.col("ntd_id") == F.col("merged")).select("merged", "final_ntd_id", "from_month")


def gather_families(rows: DataFrame, moves: DataFrame) -> DataFrame:
    """Rows of services or months, dealt out by ``family``: the agency into which theirs has merged or will merge, or else their own.

    All rows that one agency is ever credited with are of the same family, so summing them moves no row again.
    """
    rows = rows.withColumn("ntd_id", F.col("ntd_id").cast("long")).join(moves, F.col("ntd_id") == F.col("merged"), "left")
    known = rows.withColumn("family", F.coalesce("final_ntd_id", "ntd_id")).drop("merged", "legacy_ntd_id", "agency", "status", "reporter_type", "uace_cd", "uza_name", "3_mode")
    return spread(known, ["family", "mode", "tos"])


def credited_trips(months: DataFrame) -> DataFrame:
    """Monthly trips per credited agency, of months that :func:`gather_families` has dealt out."""
    numbers = months.withColumns({"year": F.col("year").cast("int"), "month": F.col("month").cast("int")})
    moved = F.col("final_ntd_id").isNotNull() & (month_index("year", "month") >= F.col("from_month"))
    credited = numbers.withColumn("ntd_id", F.when(moved, F.col("final_ntd_id")).otherwise(F.col("ntd_id")))
    return credited.groupBy("family", "ntd_id", "mode", "tos", "year", "month").agg(F.sum("UPT").alias("upt")).drop("family")


def successor_rollup(merged: DataFrame, successors: DataFrame, finals: DataFrame) -> DataFrame:
    """Monthly trips per credited agency: a merged agency's rows go to its final successor from
    its own earliest merger month on, and stay with it before."""
    return credited_trips(gather_families(merged, agency_moves(successors, finals)))


def comparable_history(sheet_rows: DataFrame, factors: DataFrame, finals: DataFrame) -> DataFrame:
    """Monthly trips of each present-day agency and mode as if today's mergers, counting and codes had always held.

    A merged agency's trips count for its final successor in all months, and retired codes for current ones.
    ``agencies`` is how many of the original agencies reported the month.  Mergers and codes only move trips
    between rows.
    """
    months = apply_adjustment_factors(service_months(sheet_rows), factors, ["UPT"])
    moves = finals.where("final_ntd_id is not null").select(F.col("ntd_id").alias("merged"), "final_ntd_id")
    mode, _ = recode(F.upper(ustrip("mode_code")), F.col("tos_code"))
    credited = months.join(moves, F.col("ntd_id") == F.col("merged"), "left").withColumns({"original": F.col("ntd_id"), "ntd_id": F.coalesce("final_ntd_id", "ntd_id"), "mode_code": mode})
    row = ["ntd_id", "mode_code", "year", "month"]
    by_agency = credited.groupBy(*row, "original").agg(F.sum("UPT").alias("upt"))
    return by_agency.groupBy(*row).agg(F.sum("upt").alias("upt"), F.count("upt").alias("agencies"))


# The same resolution stated as a recursive SQL walk over the raw table, used to test the job.
FINAL_SUCCESSOR_SQL = """
WITH RECURSIVE
links AS (SELECT DISTINCT predecessor_ntd_id AS p, successor_ntd_id AS s FROM agency_successors),
out_degree AS (SELECT p, count(*) AS n, min(s) AS s FROM links GROUP BY p),
walk(start_id, cur, hops, ok) AS (
    SELECT p, s, 1, n = 1 FROM out_degree
    UNION ALL
    SELECT w.start_id, d.s, w.hops + 1, d.n = 1
    FROM walk w JOIN out_degree d ON d.p = w.cur
    WHERE w.ok AND w.hops <= (SELECT count(*) FROM out_degree)
),
ends AS (
    SELECT start_id, cur, hops FROM walk
    WHERE ok AND cur NOT IN (SELECT p FROM out_degree)
)
SELECT o.p AS ntd_id, e.cur AS final_ntd_id, CAST(e.hops AS INTEGER) AS hops
FROM out_degree o LEFT JOIN ends e ON e.start_id = o.p
"""
