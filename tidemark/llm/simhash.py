"""Near-duplicate documents by SimHash: fingerprints that differ in a few bits at most.

Fingerprints are cut into parts.  If two differ in no more than ``most`` bits, and each part gets a radius so
that the radii and the number of parts less one add up to ``most``, then some part differs in no more than its
radius.  So one fingerprint can look for others part by part, each time under the few values within the radius.

Bits that are often alike stand in the same part.  Some values of it are then very common and others rare, and
each fingerprint gives common values a small radius or none and makes up for it with another part.  The radii
come from estimates of how many fingerprints each would have to be compared with.

Values that are still shared by many are split: of fingerprints that differ in ``most`` bits at most, one of
``most + 1`` pieces of the other bits is alike too.  That is repeated until few share a value, so no task ever
gets a group that grows with the corpus, and no pair is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import arrays
from tidemark.llm.components import connected_components, label, whole_groups
from tidemark.llm.skew import join_once_per_key, leave_out_keys
from tidemark.llm.stores import store

BITS, PARTS = 64, 3
SEED = 42
#: Groups of fingerprints up to this size are compared in one go; larger ones are split.
GROUP = 2000
#: What looking under one value costs, in comparisons.
LOOK_UP = 4


def fingerprints(docs: DataFrame, doc_id: str, text: str, size: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of each text: a bit is set if it is in the hashes of over half the shingles."""

    def measure(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> dict:
        data = arrays.LOWER[data]
        found = arrays.words(data, offsets, arrays.NOT_SPACE)
        # the words again with one space after each, so that every shingle is a stretch of bytes
        sizes = found.end - found.start
        end = np.cumsum(sizes + 1)
        start = end - sizes - 1
        joined, inside = np.full(end[-1] if len(end) else 0, 32, np.uint8), np.flatnonzero(arrays.NOT_SPACE[data])
        joined[inside + np.repeat(start - found.start, sizes)] = data[inside]
        words = np.diff(found.first)
        count = np.where(words >= size, words - size + 1, np.minimum(words, 1))
        first = np.repeat(found.first[:-1], count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        last = np.minimum(first + size, np.repeat(found.first[1:], count)) - 1
        view = memoryview(joined.tobytes())
        hashes = np.fromiter((xxhash.xxh64_intdigest(view[a:b], SEED) for a, b in zip(start[first].tolist(), (end[last] - 1).tolist())), np.uint64, len(first))
        before = np.concatenate([[0], np.cumsum(count)])
        bits = np.zeros(rows.num_rows, np.uint64)
        for bit in range(BITS):
            ones = arrays.per_text((hashes >> np.uint64(bit)) & np.uint64(1), before)
            bits |= (2 * ones > count).astype(np.uint64) << np.uint64(bit)
        return {"fingerprint": bits.view(np.int64)}

    return arrays.with_columns(docs.select(F.col(doc_id).alias("node"), F.col(text).alias("text")), measure, "fingerprint long", drop=("text",))


def _bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def group_bits(nodes: DataFrame) -> list[np.ndarray]:
    """The bit positions of each part, from how often any two bits of all fingerprints are set together."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, n = np.zeros((BITS, BITS), np.int64), 0
        for batch in batches:
            bits = _bits(batch["fingerprint"].to_numpy()).astype(np.float32)
            both += (bits.T @ bits).astype(np.int64)
            n += len(bits)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS + 1)), pa.array(np.append(both.ravel(), n))], ["place", "n"])

    found = nodes.select("fingerprint").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).orderBy("place").toPandas()["n"].to_numpy(float)
    if not len(found) or not found[-1]:
        return np.array_split(np.arange(BITS), PARTS)
    both = found[:-1].reshape(BITS, BITS) / found[-1]
    share = both.diagonal()
    spread = np.sqrt(share * (1 - share))
    alike = np.abs(both - np.outer(share, share)) / np.maximum(np.outer(spread, spread), 1e-9)
    left, parts = list(range(BITS)), []
    for size in [len(p) for p in np.array_split(np.arange(BITS), PARTS)]:
        part = [max(left, key=lambda b: alike[b, left].sum())]
        while len(part) < size:
            part.append(max((b for b in left if b not in part), key=lambda b: alike[b, part].sum()))
        left = [b for b in left if b not in part]
        parts.append(np.array(sorted(part)))
    return parts


def take_bits(values: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The bits at ``positions``, as numbers with the first position lowest."""
    out = np.zeros(len(values), np.int64)
    for i, position in enumerate(positions):
        out |= ((values >> position) & 1) << i
    return out


def count_near_values(nodes: DataFrame, parts: list[np.ndarray], most: int) -> list[list[np.ndarray]]:
    """For each half of each part and each of its values, the share of fingerprints that differ there in just 0, 1, ... bits.

    A half has at most 2**11 values, so the counts behind it are few, whatever the size of the corpus.
    """
    halves = [half for part in parts for half in np.array_split(part, 2)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros(1 << len(half), np.int64) for half in halves]
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            for total, half in zip(totals, halves):
                total += np.bincount(take_bits(values, half), minlength=len(total))
        for i, total in enumerate(totals):
            value = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(value), i)), pa.array(value), pa.array(total[value])], ["half", "value", "n"])

    found = nodes.select("fingerprint").mapInArrow(count, "half long, value long, n long").groupBy("half", "value").agg(F.sum("n").alias("n")).toPandas()
    out = []
    for i, half in enumerate(halves):
        own = found[found["half"] == i]
        near = [np.zeros(1 << len(half))]
        near[0][own["value"]] = own["n"] / max(1, own["n"].sum())
        for d in range(1, most + 1):
            flips = [sum(1 << b for b in bits) for bits in combinations(range(len(half)), d)]
            near.append(sum(near[0][np.arange(1 << len(half)) ^ flip] for flip in flips))
        out.append(near)
    return [[out[2 * i], out[2 * i + 1]] for i in range(len(parts))]


def choose_radii(values: np.ndarray, parts: list[np.ndarray], near: list, total: int, most: int) -> np.ndarray:
    """For each fingerprint the radius in each part, -1 to leave it out, that together cost the fewest comparisons.

    ``spent[b]`` is the least cost of the parts so far if their radii, each with one added, come to ``b``.
    """
    budget = most + 1
    spent, chosen = np.full((budget + 1, len(values)), np.inf), []
    spent[0] = 0
    for part, halves in zip(parts, near):
        low, high = np.array_split(part, 2)
        a, b = take_bits(values, low), take_bits(values, high)
        cost = [np.zeros(len(values))]
        for radius in range(most + 1):
            met = sum(halves[0][d][a] * halves[1][radius - d][b] for d in range(radius + 1))
            cost.append(cost[-1] + total * met + LOOK_UP * math.comb(len(part), radius))
        options = np.stack([np.stack([spent[b - k] + cost[k] if b >= k else np.full(len(values), np.inf) for k in range(budget + 1)]) for b in range(budget + 1)])
        chosen.append(options.argmin(1))
        spent = options.min(1)
    radii, left = np.zeros((len(values), len(parts)), np.int64), np.full(len(values), budget)
    for i in reversed(range(len(parts))):
        step = chosen[i][left, np.arange(len(values))]
        radii[:, i], left = step - 1, left - step
    return radii


def look_up(nodes: DataFrame, most: int) -> DataFrame:
    """``key``, ``part``, ``node`` and ``fingerprint`` for every value that a fingerprint has or looks under."""
    total = nodes.count()
    parts = group_bits(nodes)
    near = count_near_values(nodes, parts, most)
    flips = [[np.array([sum(1 << int(b) for b in bits) for bits in combinations(part, d)], np.uint64).view(np.int64) for d in range(most + 1)] for part in parts]
    masks = [np.array(sum(1 << int(b) for b in part), np.uint64).view(np.int64) for part in parts]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            radii = choose_radii(values, parts, near, total, most)
            for i, mask in enumerate(masks):
                for d in range(most + 1):
                    # its own value stands there for others to find, whatever the radius
                    at = np.arange(len(values)) if d == 0 else np.flatnonzero(radii[:, i] >= d)
                    rows = np.repeat(at, len(flips[i][d]))
                    keys = ((values[at] & mask)[:, None] ^ flips[i][d]).ravel()
                    found = [pa.array(arrays.mix(keys.view(np.uint64) + np.uint64(i)).view(np.int64)), pa.array(np.full(len(rows), mask)), batch["node"].take(pa.array(rows)), pa.array(values[rows])]
                    searching = np.full(len(rows), True) if d else radii[:, i] >= 0
                    yield pa.RecordBatch.from_arrays([*found, pa.array(searching)], ["key", "fixed", "node", "fingerprint", "searching"])

    return nodes.select("node", "fingerprint").mapInArrow(run, "key long, fixed long, node long, fingerprint long, searching boolean")


def split_groups(rows: DataFrame, most: int) -> DataFrame:
    """Rows of large groups, each once for every piece of the bits that their key leaves open.

    ``fixed`` marks the bits that the key stands for.  Pieces are made of every so many open bits.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, fixed, values = (batch[c].to_numpy() for c in ("key", "fixed", "fingerprint"))
            for mask in np.unique(fixed):
                own = np.flatnonzero(fixed == mask)
                open_ = [b for b in range(BITS) if not int(mask) >> b & 1]
                for i in range(most + 1):
                    piece = np.array(sum(1 << b for b in open_[i :: most + 1]), np.uint64).view(np.int64)
                    finer = arrays.mix(arrays.mix(key[own].view(np.uint64) + np.uint64(i + 1)) ^ (values[own] & piece).view(np.uint64))
                    rest = batch.take(pa.array(own))
                    yield pa.RecordBatch.from_arrays([pa.array(finer.view(np.int64)), pa.array(np.full(len(own), mask | piece)), rest["node"], rest["fingerprint"], rest["searching"]], batch.schema.names)

    columns = ["key", "fixed", "node", "fingerprint", "searching"]
    return rows.select(columns).mapInArrow(run, rows.select(columns).schema)


def links_in_groups(rows: DataFrame, most: int) -> DataFrame:
    """Links that join all fingerprints of a group that differ in ``most`` bits at most, directly or through others.

    Groups in which nobody searches are passed over: each of their pairs meets in another part.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key"):
            key, node, values = (table[c].to_numpy() for c in ("key", "node", "fingerprint"))
            cuts = np.flatnonzero(np.diff(key, prepend=~key[0], append=~key[-1]))
            sought = np.logical_or.reduceat(table["searching"].to_numpy(), cuts[:-1])
            start, count = cuts[:-1][sought], np.diff(cuts)[sought]
            two = start[count == 2]
            two = two[np.bitwise_count((values[two] ^ values[two + 1]).view(np.uint64)) <= most]
            a, b = [node[two]], [node[two + 1]]
            for s, n in zip(start[count > 2], count[count > 2]):
                own = values[s : s + n]
                first = label(n, lambda x, others: np.bitwise_count((own[others] ^ own[x]).view(np.uint64)) <= most)
                far = np.flatnonzero(first != np.arange(n))
                a.append(node[s + far])
                b.append(node[s + first[far]])
            pairs = np.unique(np.stack([np.concatenate(a), np.concatenate(b)]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    return rows.select("key", "node", "fingerprint", "searching").repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long")


def near_fingerprints(nodes: DataFrame, most: int) -> DataFrame:
    """Links ``a`` and ``b`` that join all nodes whose fingerprints differ in ``most`` bits at most."""
    rows, links = store(look_up(nodes, most), "looked-up"), None
    while True:
        # with no more open bits than may differ, a group can't be split, nor can it be large
        size = F.count(F.lit(1)).alias("rows")
        groups = rows.groupBy("key").agg(size, F.bool_or("searching").alias("sought"), F.bit_count(F.first("fixed")).alias("fixed"))
        large = store(groups.where((F.col("rows") > GROUP) & (F.col("fixed") < BITS - most)).select("key", "rows", "sought"), "large")
        done = large.isEmpty()
        found = store(links_in_groups(rows if done else leave_out_keys(rows, large, "key", "rows"), most), "links")
        links = found if links is None else links.union(found)
        if done:
            return links
        rows = store(split_groups(join_once_per_key(rows, large, "key", "rows").where("sought"), most), "split")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 5, most: int = 3) -> DataFrame:
    """One row for each document: ``doc_id``, ``fingerprint`` and ``component_id``.

    Words are runs of anything but white space, A-Z in lower case; a text with fewer than ``shingle_words`` is
    one shingle.  ``fingerprint`` has 16 hexadecimal digits; it is all zeros for null, empty and blank texts,
    which are linked like any others.  ``component_id`` is the smallest id among all documents linked to this
    one, directly or through others, itself included.  Repeated rows each have their row.  A row without an id
    takes the group of its fingerprint, and null if no row with an id has the same.  ``doc_id`` is a whole number.
    """
    described = store(fingerprints(docs, doc_id, text, shingle_words), "fingerprints")
    nodes = store(described.groupBy("fingerprint").agg(F.min("node").cast("long").alias("first"), F.count(F.lit(1)).alias("copies")), "nodes")
    links = near_fingerprints(nodes.where("first is not null").withColumnRenamed("first", "node"), most)
    groups = connected_components(links, "groups").withColumnRenamed("node", "first")
    nodes = store(nodes.join(groups, "first", "left").select("fingerprint", "copies", F.coalesce("component", "first").alias("component_id")), "grouped")
    found = join_once_per_key(described, nodes, "fingerprint", "copies")
    return found.select(F.col("node").alias(doc_id), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
