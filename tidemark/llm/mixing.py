"""Mixing sources to target weights: how often each document goes into a training mix.

Documents are first added up by membership pattern, the set of sources that they belong to.  The
words of the patterns are then routed to the sources' quotas as a min-cost flow in which every
repetition costs more than the one before, so nothing is repeated while fresh text is left.  That
network has one node for each pattern and source, never one for a document.  Last, whole documents
are chosen in a seeded order until each pattern has given what the flow took from it.
"""

from __future__ import annotations

import heapq
from collections import deque
from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.names import put_back, set_apart
from tidemark.llm.skew import join_once_per_key

MAX_REPEATS = 3
#: Up to so many patterns the plan is sent to all documents; a longer one is joined by pattern.
BROADCAST_PATTERNS = 50_000
BINS = 4096


def share_targets(sizes: Mapping[str | None, int], weights: Sequence[float], repeats: int = MAX_REPEATS) -> dict[str | None, float]:
    """Share the total of all sizes among the sources by weight, none above ``repeats`` times its own size.

    ``weights`` repeat over the sources in code point order, null last.  What a source can't take is
    shared again by weight among the others.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, free = dict.fromkeys(order, 0.0), float(sum(sizes.values())), list(order)
    while free:
        unit = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * unit >= repeats * sizes[s]}
        if not full:
            return target | {s: weight[s] * unit for s in free}
        for s in full:
            target[s] = float(repeats * sizes[s])
            left -= target[s]
        free = [s for s in free if s not in full]
    return target


def route(patterns: Mapping[tuple, int], targets: Mapping[str | None, float], repeats: int = MAX_REPEATS) -> dict[tuple, int]:
    """Words to take from each pattern (a tuple of sources) so that the sources reach their targets at least cost.

    The first use of a word is free, and each repetition costs one more than the last.  The flow grows
    along cheapest paths, found with potentials, until no source can be filled further.  Paths of equal cost are
    all filled before the next search, so there are few searches, however many sources there are.  A source that
    shares no document with another has only one way to be filled, and isn't part of the network.
    """
    shared = {s for p in patterns if len(p) > 1 for s in p}
    alone = {p: min(round(targets[p[0]]), repeats * size) for p, size in patterns.items() if shared.isdisjoint(p)}
    patterns = {p: size for p, size in patterns.items() if p not in alone}
    targets = {s: t for s, t in targets.items() if s in shared}
    if not patterns:
        return alone

    names: list = ["start", "end", *[("pattern", p) for p in patterns], *[("source", s) for s in targets]]
    number = {x: i for i, x in enumerate(names)}
    edges: list[list[int]] = []  # to, capacity left, cost; an edge's reverse stands next to it
    out: list[list[int]] = [[] for _ in names]

    def connect(a, b, capacity: int, cost: int = 0) -> None:
        for x, y, c, w in ((a, b, capacity, cost), (b, a, 0, -cost)):
            out[number[x]].append(len(edges))
            edges.append([number[y], c, w])

    for p, size in patterns.items():
        for again in range(repeats):
            connect("start", ("pattern", p), size, again)
        for s in p:
            connect(("pattern", p), ("source", s), repeats * size)
    for s, target in targets.items():
        connect(("source", s), "end", round(target))

    potential = [0] * len(names)
    while True:
        cost, queue = {0: 0}, [(0, 0)]
        while queue:
            c, x = heapq.heappop(queue)
            if c > cost[x]:
                continue
            for e in out[x]:
                to, capacity, weight = edges[e]
                reduced = c + weight + potential[x] - potential[to]
                if capacity > 0 and reduced < cost.get(to, float("inf")):
                    cost[to] = reduced
                    heapq.heappush(queue, (reduced, to))
        if 1 not in cost:
            break
        furthest = max(cost.values())
        potential = [p + cost.get(i, furthest) for i, p in enumerate(potential)]
        while _fill_cheapest(edges, out, potential):
            pass
    # a reversed edge's capacity is the flow that its edge carries
    return alone | {p: sum(edges[e][1] for e in out[number[("pattern", p)]] if edges[e][0] == 0) for p in patterns}


def _fill_cheapest(edges: list[list[int]], out: list[list[int]], potential: list[int]) -> bool:
    """Fill all shortest ways from node 0 to node 1 that cost nothing beyond the potentials; tells whether there was one."""
    level, queue = {0: 0}, deque([0])
    while queue:
        x = queue.popleft()
        for e in out[x]:
            to, capacity, cost = edges[e]
            if to not in level and capacity > 0 and cost + potential[x] == potential[to]:
                level[to] = level[x] + 1
                queue.append(to)
    if 1 not in level:
        return False
    tried = [0] * len(out)  # edges of each node that lead no further
    path, x = [], 0
    while True:
        if x == 1:
            amount = min(edges[e][1] for e in path)
            for e in path:
                edges[e][1] -= amount
                edges[e ^ 1][1] += amount
            path, x = [], 0
        elif tried[x] < len(out[x]):
            e = out[x][tried[x]]
            to, capacity, cost = edges[e]
            if capacity > 0 and level.get(to) == level[x] + 1 and cost + potential[x] == potential[to]:
                path.append(e)
                x = to
            else:
                tried[x] += 1
        elif path:
            x = edges[path.pop() ^ 1][0]
            tried[x] += 1
        else:
            return True


def word_count(text: str = "text") -> F.Column:
    """Words of a text, split at white space; none for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix_sources(docs: DataFrame, weights: Sequence[float], sources: str = "source", size: str = "size", order_by: Sequence[str] = ("doc_id",), repeats: int = MAX_REPEATS, seed: int = 1) -> DataFrame:
    """Add ``source_size``, ``target``, ``copies`` and ``taken`` (size times copies) to each document.

    ``sources`` is a text, or an array of texts for documents that belong to several; null counts as a
    source of its own, last in order.  For a document of several sources, ``source_size`` and ``target``
    are the sums over them.  ``order_by`` and ``seed`` fix the order of choice, so reruns agree and
    repeated rows are treated alike.  Documents of size 0 take nothing, no document is taken more than
    ``repeats`` times, and an empty table gives an empty result.
    """
    docs, names = set_apart(docs)
    sources, size, order_by = names[sources], names[size], [names[c] for c in order_by]
    member = F.col(sources) if docs.schema[sources].dataType.typeName() == "array" else F.array(sources)
    docs = docs.withColumn("_members", F.sort_array(F.array_distinct(F.when(F.size(member) > 0, member).otherwise(F.array(F.lit(None).cast("string"))))))
    docs = docs.withColumn("_pattern", F.to_json("_members")).withColumn("_bin", F.pmod(F.xxhash64(F.lit(seed), *order_by), F.lit(BINS)))

    bins = docs.groupBy("_pattern", "_members", "_bin").agg(F.sum(size).alias("_words"), F.count(F.lit(1)).alias("_docs"))
    totals = bins.groupBy("_pattern", "_members").agg(F.sum("_words").alias("words"), F.sum("_docs").alias("docs")).collect()
    patterns = {tuple(r._members): int(r.words or 0) for r in totals}
    sizes: dict = {}
    for members, words in patterns.items():
        for s in members:
            sizes[s] = sizes.get(s, 0) + words
    targets = share_targets(sizes, weights, repeats)
    taken = route(patterns, targets, repeats)
    plan = [
        (r._pattern, r.docs, sum(sizes[s] for s in r._members), sum(targets[s] for s in r._members), *divmod(taken[tuple(r._members)], max(1, patterns[tuple(r._members)])))
        for r in totals
    ]
    small = len(plan) <= BROADCAST_PATTERNS
    plan = docs.sparkSession.createDataFrame(plan, "_pattern string, _docs long, source_size long, target double, _copies long, _rest long")

    chosen = bins.drop("_docs").join(F.broadcast(plan) if small else plan, "_pattern").groupBy("_pattern").applyInPandas(_fill, "_pattern string, _bin long, _again long")
    planned = docs.join(F.broadcast(plan), "_pattern") if small else join_once_per_key(docs, plan, "_pattern", "_docs")
    found = planned.join(chosen, ["_pattern", "_bin"], "left")
    copies = F.col("_copies") + F.coalesce("_again", F.lit(0))
    found = found.withColumn("copies", copies).withColumn("taken", F.col(size) * copies)
    return put_back(found, names, ["source_size", "target", "copies", "taken"])


def _fill(bins: pd.DataFrame) -> pd.DataFrame:
    """The bins of one pattern, at most ``BINS``, whose documents are taken once more to make up the rest."""
    left, chosen = int(bins["_rest"].iloc[0]), []
    for number, words in bins.sort_values("_bin")[["_bin", "_words"]].itertuples(index=False):
        if words <= left:
            chosen.append(number)
            left -= words
    return pd.DataFrame({"_pattern": bins["_pattern"].iloc[0], "_bin": chosen, "_again": 1})
