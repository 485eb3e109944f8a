"""Connected components of a graph of any size, and of the small graphs inside one task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.stores import store


def connected_components(links: DataFrame, name: str = "components") -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for all nodes in ``links`` (columns ``a`` and ``b``).

    Every round ties each node's larger neighbours to its smallest one, and then its smaller neighbours
    too.  The graph becomes one star for each component after a number of rounds that grows with the
    logarithm of its diameter.  Smallest neighbours are combined before the shuffle, so a node with
    very many links costs no task more than others.
    """
    stars = store(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), name)
    before = None
    while True:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a")
        stars = store(smaller.select("a", F.col("least").alias("b")).union(smaller.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")).distinct(), name)
        now = tuple(stars.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            ends = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(ends)
        before = now


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Join batches that are sorted by ``key`` into tables that never end within a group of equal keys."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(batch.schema.get_field_index(key)).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1]))  # where the last group begins
        if cut or (kept and kept[-1].column(kept[-1].schema.get_field_index(key))[-1].as_py() != keys[0]):
            yield from [pa.Table.from_batches([*kept, batch.slice(0, cut)])] if kept or cut else []
            kept = []
        kept.append(batch.slice(cut))
    if kept:
        yield pa.Table.from_batches(kept)


def label(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of ``count`` members the first member of its component, where ``near`` tells which others a member links to.

    A member is only compared with those that no component has yet, so a dense group takes few comparisons.
    """
    first, open_ = np.arange(count), np.arange(count)
    while len(open_):
        seed, open_ = open_[0], open_[1:]
        reached = [seed]
        while reached and len(open_):
            linked = near(reached.pop(), open_)
            first[open_[linked]] = seed
            reached.extend(open_[linked])
            open_ = open_[~linked]
    return first
