"""Near-duplicate documents by MinHash with tensored banding, confirmed on full shingle sets.

1. Each text becomes a set of word shingles.  Documents with equal sets are one node from then on, so
   any number of exact copies costs no more than one document.
2. Two sides of small hashes, each of one or two minimum hashes, are combined into a table key for every
   pair across: as many tables as in plain banding from about the square root of the minimum hashes.
3. Nodes that share a key and whose sketches are roughly alike go into one cluster.  The bound for
   sketches lies so far below the one for links that it only keeps unlike texts apart.
4. The full sets of each cluster meet in tasks and are compared exactly.  A cluster too large for one
   task is cut into blocks, and each block first meets a few seeds.  That joins most near copies; only
   the members still outside the cluster's main group then meet all others, block by block.
5. The confirmed links' connected components are the groups of near-duplicates.

The number of keys and the bound for sketches follow from the similarity asked for.  A pair of just that
similarity is missed at most three times in 10,000, whether it is 0.6, 0.8 or 0.85, and a more similar one
less often; most of those are still joined through a third document.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import arrays
from tidemark.llm.components import connected_components, label, whole_groups
from tidemark.llm.names import put_back, set_apart
from tidemark.llm.skew import join_once_per_key
from tidemark.llm.stores import store

SKETCH = 32
#: How often a pair of just the similarity asked for may share no key, and how often its sketches may be too unlike.
NO_KEY, UNLIKE_SKETCH = 2.7e-4, 3e-5
#: Small hashes on a side up to which each is made of two minimum hashes; beyond, single ones take fewer keys.
LONGEST_SIDE = 10
BLOCK_DOCS = 400
#: One in so many members of a cluster's first block is a seed.
SEED_SHARE = 4


def tables(least: float) -> tuple[int, int, int]:
    """For links from a similarity of ``least``: small hashes on each side, minimum hashes in each, and equal sketch bytes needed."""
    s = min(least, 0.99)
    for pair in (2, 1):
        # a pair has no key in common if all small hashes of either side differ
        side = math.ceil(math.log(NO_KEY / 2) / math.log(1 - s**pair))
        if side <= LONGEST_SIDE:
            break
    alike, below = 0, (1 - s) ** SKETCH
    while below <= UNLIKE_SKETCH:
        alike += 1
        below += math.comb(SKETCH, alike) * s**alike * (1 - s) ** (SKETCH - alike)
    return side, pair, alike


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``size`` words; of all its words if there are fewer."""
    found = arrays.words(arrays.LOWER[data], offsets, arrays.NOT_SPACE)
    at, key = found.windows(size)
    cuts = np.searchsorted(at, found.first)
    sets = [np.unique(key[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
    few = np.flatnonzero((np.diff(found.first) > 0) & (np.diff(cuts) == 0))
    if len(few):
        whole = arrays.span_hash(arrays.prefix_sums(found.hash), found.first[few], found.first[few + 1])
        for i, h in zip(few, whole):
            sets[i] = np.array([h])
    return sets


def _signatures(sets: list[np.ndarray], count: int) -> np.ndarray:
    """``count`` minimum hashes for each set; zeros for an empty one."""
    sizes = np.array([len(s) for s in sets])
    out = np.zeros((len(sets), count), np.uint64)
    if sizes.any():
        start = np.cumsum(sizes[sizes > 0]) - sizes[sizes > 0]
        members = np.concatenate(sets)
        for i, factor in enumerate(arrays.mix(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)):
            out[sizes > 0, i] = np.minimum.reduceat(members * factor, start)
    return arrays.mix(out)


def _describe(docs: DataFrame, doc_id: str, text: str, size: int, side: int, pair: int) -> DataFrame:
    """For each document the size and a digest of its set, the small hashes and the sketch."""

    def measure(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> dict:
        sets = shingle_sets(data, offsets, size)
        minima = _signatures(sets, max(SKETCH, 2 * side * pair))
        small = minima[:, : 2 * side * pair].reshape(len(sets), 2 * side, pair)
        small = arrays.mix(small[:, :, 0] + np.uint64(3) * small[:, :, -1])
        ends = np.arange(0, 2 * side * len(sets) + 1, 2 * side, dtype=np.int32)
        return {
            "n_shingles": np.array([len(s) for s in sets], np.int64),
            "digest": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
            "small": pa.ListArray.from_arrays(ends, small.ravel().view(np.int64)),
            "sketch": pa.array([row.tobytes() for row in minima[:, :SKETCH].astype(np.uint8)], pa.binary()),
        }

    return arrays.with_columns(docs.select(F.col(doc_id).alias("node"), F.col(text).alias("text")), measure, "n_shingles long, digest binary, small array<long>, sketch binary", drop=("text",))


def _rough_links(nodes: DataFrame, side: int, alike: int) -> DataFrame:
    """Links between nodes that share a table key and have roughly equal sketches; one for each node and key at most."""
    keys = F.flatten(F.transform(F.slice("small", 1, side), lambda a, i: F.transform(F.slice("small", side + 1, side), lambda b, j: F.xxhash64(a, b, i, j))))
    keyed = nodes.select(F.explode(keys).alias("key"), "node", "sketch")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key"):
            key, node = table["key"].to_numpy(), table["node"].to_numpy()
            sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, SKETCH)
            cuts = np.flatnonzero(np.diff(key, prepend=~key[0], append=~key[-1]))
            start, count = cuts[:-1], np.diff(cuts)
            two = start[count == 2]
            two = two[(sketch[two] == sketch[two + 1]).sum(1) >= alike]
            a, b = [node[two]], [node[two + 1]]
            for s, n in zip(start[count > 2], count[count > 2]):
                own = sketch[s : s + n]
                first = label(n, lambda x, others: (own[others] == own[x]).sum(1) >= alike)
                far = np.flatnonzero(first != np.arange(n))
                a.append(node[s + far])
                b.append(node[s + first[far]])
            pairs = np.stack([np.concatenate(a), np.concatenate(b)])
            pairs = np.unique(pairs, axis=1) if pairs.size else pairs
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a long, b long").distinct()


def _confirmed_links(docs: DataFrame, clusters: DataFrame, size: int, least: float) -> DataFrame:
    """Links that join all members of a cluster whose full sets have a Jaccard similarity of at least ``least``.

    ``docs`` has ``node`` and ``text``.  Members are dealt into blocks by hash.  Two members of the main
    group needn't meet, since they are joined already; every other pair meets.
    """
    # few clusters have several blocks, so this table is small and is sent to the members
    large = store(clusters.groupBy("component").agg(F.ceil(F.count("node") / BLOCK_DOCS).cast("int").alias("blocks")).where("blocks > 1"), "large")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = clusters.join(large, "component", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn("block", own)
    seed = (F.col("block") == 0) & (F.pmod(F.xxhash64("node", F.lit(1)), F.lit(SEED_SHARE)) == 0)
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    units = F.transform(F.when(seed, every).otherwise(F.array("block")), lambda i: F.xxhash64("component", i))
    dealt = store(dealt.withColumn("units", units), "placed")
    # all texts are shuffled once, at any size: a plan that changes with it would hide what a larger corpus costs
    texts = store(docs.join(dealt.select("node", "units", "blocks").hint("merge"), "node"), "texts")
    links = _links_in_units(texts, size, least)
    if large.isEmpty():
        return links

    links = store(links, "links")
    members = dealt.where("blocks > 1").drop("units")
    joined = connected_components(links.join(members.select(F.col("node").alias("a")), "a", "left_semi"), "joined")
    members = store(members.join(joined.withColumnRenamed("component", "group"), "node", "left").withColumn("group", F.coalesce("group", "node")), "members")
    groups = members.groupBy("component", "group").agg(F.count("node").alias("n"))
    main = groups.groupBy("component").agg(F.max(F.struct("n", "group")).alias("main"), F.sum("n").alias("n"))
    main = main.select("component", F.col("main.group").alias("main"), F.ceil((F.col("n") - F.col("main.n")) / BLOCK_DOCS).cast("int").alias("parts"))
    left = members.join(store(main.where("parts > 0"), "main"), "component")
    part = F.pmod(F.xxhash64("node", F.lit(2)), F.col("parts")).cast("int")
    # each part of the outside members meets each block of all members
    units = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda j: F.xxhash64("component", j, "block"))
    outside = F.when(F.col("group") != F.col("main"), F.transform(every, lambda i: F.xxhash64("component", part, i))).otherwise(F.array().cast("array<long>"))
    placed = store(left.select("node", F.array_union(units, outside).alias("units")), "placed")
    return links.union(_links_in_units(texts.where("blocks > 1").drop("units").join(placed, "node"), size, least))


def _links_in_units(texts: DataFrame, size: int, least: float) -> DataFrame:
    """Links between the nodes that have one of their ``units`` in common, each unit one task's work."""
    rows = texts.select(F.explode("units").alias("unit"), "node", "text")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "unit"):
            unit, node, sets = table["unit"].to_numpy(), table["node"].to_numpy(), []
            for _, data, offsets in arrays.blocks(table.select(["text"]).to_batches(), "text"):
                sets += shingle_sets(data, offsets, size)
            cuts = np.flatnonzero(np.diff(unit, prepend=~unit[0], append=~unit[-1]))
            a, b = [], []
            for s, e in zip(cuts[:-1], cuts[1:]):
                first = _exact(sets[s:e], least)
                far = np.flatnonzero(first != np.arange(e - s))
                a.append(node[s + far])
                b.append(node[s + first[far]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return rows.repartition("unit").sortWithinPartitions("unit").mapInArrow(link, "a long, b long")


def _exact(sets: list[np.ndarray], least: float) -> np.ndarray:
    """Components of a few sets that link where the intersection is at least ``least`` of the union."""
    if len(sets) == 1:
        return np.zeros(1, int)
    sizes = np.array([len(s) for s in sets])
    names, number = np.unique(np.concatenate(sets), return_inverse=True)
    start = np.cumsum(sizes) - sizes
    marked = np.zeros(len(names), bool)
    percent = round(100 * least)

    def near(x: int, others: np.ndarray) -> np.ndarray:
        fit = (100 * np.minimum(sizes[others], sizes[x]) >= percent * np.maximum(sizes[others], sizes[x])) & (sizes[others] > 0)
        out = np.zeros(len(others), bool)
        close = others[fit]
        if len(close):
            mine = number[start[x] : start[x] + sizes[x]]
            marked[mine] = True
            length = sizes[close]
            begin = np.cumsum(length) - length
            members = np.repeat(start[close] - begin, length) + np.arange(length.sum())
            common = np.add.reduceat(marked[number[members]], begin, dtype=np.int64)
            marked[mine] = False
            out[fit] = 100 * common >= percent * (length + sizes[x] - common)
        return out

    return label(len(sets), near)


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 5, least: float = 0.8) -> DataFrame:
    """One row for each document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Words are runs of anything but white space, A-Z in lower case.  ``component_id`` is the smallest id
    among all documents linked to this one, directly or through others, itself included; ``kept`` is true
    for the document of that id.  Null, empty and blank texts have no shingles and are linked with
    nothing.  Rows that share an id count as one document, and each has its row in the result; a row
    without an id is linked with nothing and kept.  ``doc_id`` is a whole number.
    """
    side, pair, alike = tables(least)
    described = store(_describe(docs, doc_id, text, shingle_words, side, pair), "described")
    nodes = described.where("digest is not null and node is not null").groupBy("digest").agg(F.min(F.struct("node", "small", "sketch")).alias("first"))
    nodes = nodes.select("digest", "first.*")
    clusters = connected_components(_rough_links(nodes, side, alike), "clusters")
    links = _confirmed_links(docs.select(F.col(doc_id).alias("node"), F.col(text).alias("text")), clusters, shingle_words, least)
    alike = described.where("digest is not null and node is not null").groupBy("digest").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("rows"))
    copies = join_once_per_key(described.select("node", "digest"), store(alike.where("rows > 1"), "alike"), "digest", "rows")
    copies = copies.where("node != first").select(F.col("node").alias("a"), F.col("first").alias("b"))
    groups = connected_components(links.union(copies), "groups")
    found = described.join(groups, "node", "left").withColumn("component_id", F.coalesce("component", "node"))
    return found.select(F.col("node").alias(doc_id), "n_shingles", "component_id", F.col("node").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 5, least: float = 0.8) -> DataFrame:
    """The documents with one of each group of near-duplicates, the one with the smallest id.

    Of several rows with the same id one stays.  Rows without an id all stay.
    """
    docs, names = set_apart(docs)
    own = names[doc_id]
    ids = near_duplicates(docs, own, names[text], shingle_words, least).where("kept").groupBy(own).agg((F.count(F.lit(1)) > 1).alias("repeated"))
    ids = store(ids, "kept")
    kept = docs.join(ids, own).select(*docs.columns, "repeated")
    once = kept.where("not repeated").union(kept.where("repeated").dropDuplicates([own])).drop("repeated")
    return put_back(once.union(docs.where(F.col(own).isNull())), names)
