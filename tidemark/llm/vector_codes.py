"""Vectors compressed to short codes: one byte for each part, the number of its nearest codebook entry.

Components become whole numbers first, so that sums are exact and every run gives the same codes, however
Spark deals out the rows.  Only the codebooks and the sums behind them, a few numbers for each entry, reach
the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.stores import store

PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: What a component of 1 becomes.
SCALE = 4096
#: Larger components count as this, so that no sum of squares leaves 64 bits.
LARGEST = 1 << 24
BLOCK_ROWS = 2000


def whole_components(vectors: DataFrame, vec_id: str, vector: str, label: str) -> DataFrame:
    """``vec_id``, ``label`` and ``components`` of each usable vector."""
    usable = F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int"))
    return vectors.where(usable).select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), whole.alias("components"))


def parts_of(column: pa.Array, width: int) -> np.ndarray:
    """The vectors of an Arrow column cut into parts of ``width``: an array of vectors by parts by components."""
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy()
    out = np.zeros((len(column), PARTS * width), np.int64)
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return out.reshape(len(column), PARTS, width)


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point its nearest entry, the first of equally near ones, and the squared distance.

    Entries are sorted by the sum of their components.  The search begins where a point's own sum would stand
    and goes outward on both sides, always to the entry whose sum is closer.  A gap between sums means a squared
    distance of at least its square over the number of components.  Once that is more than the best distance, no
    entry further out can be as near.
    """
    count, width = points.shape
    order = np.argsort(entries.sum(1), kind="stable")
    sums = np.concatenate([[np.inf], entries.sum(1)[order], [np.inf]])  # nothing lies beyond the ends
    own = points.sum(1)
    above = np.searchsorted(sums[1:-1], own) + 1
    below = above - 1
    best, index = np.full(count, np.iinfo(np.int64).max), np.full(count, len(entries))
    open_ = np.arange(count)
    while len(open_):
        down, up = np.abs(own[open_] - sums[below[open_]]), np.abs(sums[above[open_]] - own[open_])
        gap = np.minimum(down, up)
        # a little room for rounding: to look at one entry more does no harm
        more = gap * gap <= best[open_] * (width * (1 + 1e-9))
        open_, downward = open_[more], (down <= up)[more]
        at = np.where(downward, below[open_], above[open_])
        below[open_] -= downward
        above[open_] += ~downward
        entry = order[at - 1]
        distance = ((points[open_] - entries[entry]) ** 2).sum(1)
        closer = (distance < best[open_]) | ((distance == best[open_]) & (entry < index[open_]))
        best[open_[closer]], index[open_[closer]] = distance[closer], entry[closer]
    return index, best


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for low in range(0, batch.num_rows, BLOCK_ROWS):
            rows = batch.slice(low, BLOCK_ROWS)
            yield rows, parts_of(rows["components"], width)


def move_entries(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with each entry at the mean of the parts nearest to it, rounded down; unused entries stay."""
    width = codebooks.shape[2]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(codebooks.shape, np.int64), np.zeros(codebooks.shape[:2], np.int64)
        for _, parts in _blocks(batches, width):
            for p in range(PARTS):
                index, _ = nearest(parts[:, p], codebooks[p])
                np.add.at(sums[p], index, parts[:, p])
                counts[p] += np.bincount(index, minlength=codebooks.shape[1])
        part, entry = np.nonzero(counts)
        columns = [pa.array(part), pa.array(entry), pa.array(counts[part, entry]), pa.array(list(sums[part, entry]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["part", "entry", "n", "sums"])

    found = vectors.select("components").mapInArrow(add_up, "part long, entry long, n long, sums array<long>")
    total = found.groupBy("part", "entry").agg(F.sum("n").alias("n"), *[F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(width)])
    moved = codebooks.copy()
    for part, entry, n, *sums in total.collect():  # at most one row for each entry
        moved[part, entry] = [s // n for s in sums]
    return moved


def learn_codebooks(vectors: DataFrame, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks as an array of parts by entries by components, begun with the vectors of the smallest ids."""
    width = -(-(vectors.agg(F.max(F.size("components"))).first()[0] or 0) // PARTS)
    first = vectors.select("vec_id", "components").orderBy(F.asc_nulls_last("vec_id"), "components").limit(entries).toArrow()
    codebooks = parts_of(first["components"].combine_chunks(), width).transpose(1, 0, 2)
    for _ in range(rounds if first.num_rows else 0):
        codebooks = move_entries(vectors, codebooks)
    return codebooks


def compress(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label", entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """Code and error of each vector: ``vec_id, code, error, label_error, codebooks_sha256``.

    A vector is cut into eight equal parts, and each part becomes the number of the nearest entry in its
    codebook, two hexadecimal digits.  ``error`` is the squared distance between the vector and what its code
    stands for, in units of ``1 / SCALE``; ``label_error`` adds it up over all vectors with the same label, and
    is null where that doesn't fit 64 bits.  Vectors that are null or hold null, NaN or infinite components have
    no row.  Shorter vectors than the longest count as if zeros followed, as do lengths that eight doesn't
    divide.  Rows that repeat an id each have their own row.
    """
    rows = store(whole_components(vectors, vec_id, vector, label), "vectors")
    codebooks = learn_codebooks(rows, entries, rounds)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, parts in _blocks(batches, codebooks.shape[2]):
            found = [nearest(parts[:, p], codebooks[p]) for p in range(PARTS)]
            codes = np.stack([index for index, _ in found], 1).astype(np.uint8)
            error = sum(distance for _, distance in found)
            yield pa.RecordBatch.from_arrays([block["vec_id"], block["label"], pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(error)], ["vec_id", "label", "code", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    coded = store(rows.mapInArrow(encode, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long"), "codes")
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    found = coded.join(totals, F.col("label").eqNullSafe(F.col("of")), "left")
    return found.select(F.col("vec_id").alias(vec_id), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
