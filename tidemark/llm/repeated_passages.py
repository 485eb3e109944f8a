"""Passages that repeat across documents, by a distributed sort of sampled substrings.

A difference cover is a sample of text positions such that two equal substrings always have sampled
positions at the same place inside them.  Sorting the samples is then enough to order, and so to match,
all suffixes.  The cover here is chosen by content: of the short substrings that start in a window, the
one with the smallest hash is sampled.  About one position in sixteen is, where a cover by residues
would need one in five for windows of 50 bytes.

1. Windows in a row that share a sample are one segment.  Segments are sorted by their sample, then by
   their whole text, then by document, and compared with the ones next to them.  One that also stands in
   an earlier document is repeated.  Of the others, one can only have a repeated window if another
   document has the same sample with the same text on one of its sides.
2. Such segments agree around the sample but not to their ends, as at the edges of a passage.  The same
   sort runs again on each of their windows.
3. The repeated windows of each document, laid over each other, are its repeated passages.

Tasks compare the segments of their own texts first and send only one of many equal ones to the sort,
so a passage that stands in a third of all documents makes no large group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import arrays
from tidemark.llm.components import whole_groups
from tidemark.llm.names import put_back, set_apart
from tidemark.llm.skew import join_once_per_key, leave_out_keys
from tidemark.llm.stores import store

PASSAGE_BYTES = 50
#: What a row of a sort is: to be compared, known to be repeated, known to need its windows compared, or a sign that others have this sample.
OPEN, REPEATED, UNSURE, SIGN = range(4)
SORTED = "key long, whole long, node long, version long, start long, windows int, kind int, sides int"


def segments(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """First window, number of windows, sample hash, text hash and side hashes of each segment of a block.

    A window reaches beyond its sample by half of the remaining bytes or more on one side at least.  The
    side hashes are a byte for each side's bytes up to there, so windows can only be equal where one is.
    """
    gram = 2 * size // 5
    side = (size - gram + 1) // 2
    width = size - gram + 1
    inside = np.zeros(len(data) + 1, np.int32)
    long = np.diff(offsets) >= size
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[1:][long] - size + 1, -1)
    window = np.flatnonzero(np.cumsum(inside[:-1]))
    if not len(window):
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 3
    sums = arrays.prefix_sums(data)
    n = len(data) - gram + 1
    sample = arrays.span_hash(sums, slice(0, n), slice(gram, gram + n))
    # the smallest hash in each window and, of equal ones, the first: the position stands in the low bits
    least = (sample & np.uint64(0xFFFFFFFF << 32)) | np.arange(n, dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    at = (least[window] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    count = np.diff(first, append=len(at))
    start = window[first]
    at = at[first]
    left = arrays.span_hash(sums, np.maximum(at - side, 0), at) & np.uint64(0xFF)
    right = arrays.span_hash(sums, at + gram, np.minimum(at + gram + side, len(data))) & np.uint64(0xFF)
    return start, count, sample[at], arrays.span_hash(sums, start, start + count + size - 1), left << np.uint64(8) | right


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination begins in sorted columns."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return new


def compare(key: np.ndarray, whole: np.ndarray, node: np.ndarray, sides: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Which rows have an equal one in an earlier document, and which others agree in key and one side with another document."""
    repeated, shared = np.zeros(len(key), bool), np.zeros(len(key), bool)
    order = np.lexsort((node, whole, key))
    new = _runs(key[order], whole[order])
    repeated[order] = node[order] > node[order][new][np.cumsum(new) - 1]
    if sides is not None and len(key):
        # most keys stand alone; the rest is looked at once for each side
        new = np.flatnonzero(_runs(key[order]))
        many = order[np.repeat(np.diff(new, append=len(key)) > 1, np.diff(new, append=len(key)))]
        for shift in (8, 0) if len(many) else ():
            side = (sides[many] >> shift) & 0xFF
            inner = np.lexsort((whole[many], side, key[many]))
            by, side = many[inner], side[inner]
            new = _runs(key[by], side)
            start = np.flatnonzero(new)
            texts = np.add.reduceat(_runs(key[by], side, whole[by]), start, dtype=np.int64)
            several = (np.minimum.reduceat(node[by], start) < np.maximum.reduceat(node[by], start)) & (texts > 1)
            shared[by] |= several[np.cumsum(new) - 1]
    return repeated, shared & ~repeated


def _joined(start: np.ndarray, count: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Some segments of a block, those that follow directly on one another made into one."""
    start, count = start[rows], count[rows]
    if not len(start):
        return start, count
    first = np.flatnonzero(np.append(True, start[1:] != start[:-1] + count[:-1]))
    return start[first], np.add.reduceat(count, first)


def _batch(kind: int, key, whole, node, version, start, count, sides) -> pa.RecordBatch:
    columns = [key.view(np.int64), whole.view(np.int64), node, version, start, count.astype(np.int32), np.full(len(key), kind, np.int32), sides.astype(np.int32)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in SORTED.split(", ")])


def _send(rows: pa.RecordBatch, offsets: np.ndarray, start, count, key, whole, sides=None) -> Iterator[pa.RecordBatch]:
    """The segments of a block for the sort, after those that the block itself can settle."""
    ids, versions = (rows.column(rows.schema.get_field_index(c)).to_numpy() for c in ("node", "version"))
    text = np.searchsorted(offsets, start, "right") - 1
    repeated, shared = compare(key, whole, ids[text], sides)
    sides = np.zeros(len(key), np.int64) if sides is None else sides
    left = ~repeated & ~shared
    yield _batch(OPEN, key[left], whole[left], ids[text[left]], versions[text[left]], start[left] - offsets[text[left]], count[left], sides[left])
    for kind, some in ((REPEATED, repeated), (UNSURE, shared)):
        s, n = _joined(start, count, some)
        t = np.searchsorted(offsets, s, "right") - 1
        spread = arrays.mix(ids[t].view(np.uint64) + s.view(np.uint64))
        yield _batch(kind, spread, spread, ids[t], versions[t], s - offsets[t], n, np.zeros(len(s)))
    some = np.flatnonzero(shared)
    if len(some):  # one sign for each key and side is enough
        signs = np.unique(np.concatenate([some[np.unique(key[some] + arrays.mix((sides[some] >> np.uint64(shift) & np.uint64(0xFF)) + np.uint64(1)), return_index=True)[1]] for shift in (8, 0)]))
        yield _batch(SIGN, key[signs], arrays.mix(key[signs]), ids[text[signs]], versions[text[signs]], np.zeros(len(signs), np.int64), np.zeros(len(signs)), sides[signs])


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated segments, and those whose windows are to be compared, from rows sorted by key."""
    for table in whole_groups(batches, "key"):
        row = {c: table[c].to_numpy() for c in table.column_names}
        repeated, shared = row["kind"] == REPEATED, row["kind"] == UNSURE
        met = np.flatnonzero((row["kind"] == OPEN) | (row["kind"] == SIGN))
        if len(met):
            repeated[met], shared[met] = compare(row["key"][met], row["whole"][met], row["node"][met], row["sides"][met])
        found = (repeated | shared) & (row["kind"] != SIGN)
        yield pa.RecordBatch.from_arrays([pa.array(row[c][found]) for c in ("node", "version", "start", "windows")] + [pa.array(shared[found])], ["node", "version", "start", "windows", "unsure"])


def _sort(rows: DataFrame) -> DataFrame:
    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(_settle, "node long, version long, start long, windows int, unsure boolean")


def _by_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy("node", "version").agg(F.collect_list("start").alias("starts"), F.collect_list("windows").alias("counts"))


def _spans(rows: pa.RecordBatch, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First windows and numbers of windows in ``starts`` and ``counts``, as positions in the block."""
    starts, counts = (rows.column(rows.schema.get_field_index(c)) for c in ("starts", "counts"))
    text = np.repeat(offsets[:-1], starts.value_lengths().fill_null(0).to_numpy())
    return text + starts.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)


def find_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = PASSAGE_BYTES) -> DataFrame:
    """The documents with ``starts`` and ``counts``: runs of windows of ``size`` bytes that also start in a document with a smaller id.

    Texts count as UTF-8 bytes, and no window spans two of them.  Null, empty and shorter texts have no
    window.  Rows that share an id don't repeat one another.  Rows without an id are compared with
    nothing.  Both columns are null where nothing repeats.  ``doc_id`` is a whole number; columns of the
    same names as the new ones are replaced.
    """
    docs, names = set_apart(docs)
    docs, text = docs.withColumn("node", F.col(names[doc_id]).cast("long")), names[text]
    # rows that share an id but not their text are told apart by its hash
    several = docs.groupBy("node").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1 and node is not null")
    several = store(several, "repeated-ids")
    if several.isEmpty():
        docs = docs.withColumn("version", F.lit(0).cast("long"))
    else:
        again = join_once_per_key(docs, several, "node", "rows").withColumn("version", F.xxhash64(text))
        once = leave_out_keys(docs, several, "node", "rows").withColumn("version", F.lit(0).cast("long"))
        docs = once.unionByName(again.drop("rows"))
    texts = docs.where("node is not null").select("node", "version", F.col(text).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in arrays.blocks(batches, "text", 2 * arrays.BLOCK_BYTES):
            yield from _send(rows, offsets, *segments(data, offsets, size))

    found = store(_sort(texts.mapInArrow(cut, SORTED)), "segments")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in arrays.blocks(batches, "text"):
            start, count = _spans(rows, offsets)
            each = np.unique(np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum()))
            sums = arrays.prefix_sums(data)
            yield from _send(rows, offsets, each, np.ones(len(each), np.int64), arrays.span_hash(sums, each, each + size), arrays.span_hash(sums, each, each + size // 2))

    unsure = texts.join(_by_document(found.where("unsure")), ["node", "version"])
    single = store(_sort(unsure.mapInArrow(windows, SORTED)), "windows")
    repeats = _by_document(found.where("not unsure").union(single.where("not unsure")).drop("unsure"))
    return put_back(docs.join(repeats, ["node", "version"], "left"), names, ["starts", "counts"])


def cut_repeats(found: DataFrame, text: str = "text", size: int = PASSAGE_BYTES, drop: tuple[str, ...] = ()) -> DataFrame:
    """Take the repeated windows that ``find_repeats`` found out of the texts.

    Adds ``n_bytes``, ``n_removed``, ``n_spans`` (the stretches taken out) and ``kept_sha256`` of the bytes
    left, and puts what is left in place of the text, without characters that were cut in half.  A null
    text stays null.
    """

    def measure(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> dict:
        start, count = _spans(rows, offsets)
        edge = np.zeros(len(data) + 1, np.int32)
        np.add.at(edge, start, 1)
        np.add.at(edge, start + count + size - 1, -1)
        gone = np.cumsum(edge[:-1]) > 0
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        cuts = offsets[:-1][np.diff(offsets) > 0]
        begins[cuts] = gone[cuts]
        left = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
        old = rows.column(rows.schema.get_field_index(text))
        out = {} if text in drop else {text: pa.array([x.decode(errors="ignore") if o else None for x, o in zip(left, old.is_valid().to_pylist())], pa.string())}
        return out | {
            "n_bytes": np.diff(offsets),
            "n_removed": arrays.per_text(gone, offsets),
            "n_spans": arrays.per_text(begins, offsets),
            "kept_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in left], pa.string()),
        }

    kept = "" if text in drop else f"`{text}` string, "
    return arrays.with_columns(found, measure, f"{kept}n_bytes long, n_removed long, n_spans long, kept_sha256 string", text, (*drop, "starts", "counts"))
