"""Joins in which one key may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is hot if it has more than one in so many rows, so there are never more hot keys than this.
HOT_SHARE = 1000


def _hot(lookup: DataFrame, size: str) -> F.Column:
    total = lookup.agg(F.sum(size)).first()[0] or 0
    return F.col(size) * HOT_SHARE > total


def join_once_per_key(rows: DataFrame, lookup: DataFrame, key: str, size: str) -> DataFrame:
    """Inner join of ``rows`` with a table that has each ``key`` once, and in ``size`` how many rows have it.

    Fewer than ``HOT_SHARE`` keys are hot.  Those are broadcast, so their rows stay where they are; all other
    rows are shuffled by key.  Both inputs are read twice and should be stored.
    """
    hot = _hot(lookup, size)
    rest = rows.join(F.broadcast(lookup.where(hot).select(key)), key, "left_anti")
    return rows.join(F.broadcast(lookup.where(hot)), key).unionByName(rest.join(lookup.where(~hot), key))


def leave_out_keys(rows: DataFrame, lookup: DataFrame, key: str, size: str) -> DataFrame:
    """The rows whose ``key`` isn't in a table like that of :func:`join_once_per_key`."""
    hot = _hot(lookup, size)
    rest = rows.join(F.broadcast(lookup.where(hot).select(key)), key, "left_anti")
    return rest.join(lookup.where(~hot).select(key), key, "left_anti")
