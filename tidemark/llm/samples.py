"""Bounded samples of labelled documents to learn from, and counts of hashed features."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import arrays

SLICES = 1 << 20


def labelled_sample(docs: DataFrame, label: str, per_label: int, seed: str = "doc_id") -> DataFrame:
    """About ``per_label`` documents of each label, or all if there are fewer, chosen by the hash of ``seed``."""
    docs = docs.where(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in docs.groupBy(label).count().collect()}
    share = F.coalesce(*[F.when(F.col(label) == k, F.lit(int(SLICES * min(1, per_label / n)))) for k, n in counts.items()], F.lit(0))
    return docs.where(F.pmod(F.xxhash64(F.lit("sample"), seed), F.lit(SLICES)) < share)


def grams(data: np.ndarray, size: int, buckets: int) -> np.ndarray:
    """A bucket for the ``size`` bytes, at most eight, that start at each position."""
    code = np.zeros(max(0, len(data) - size + 1), np.uint64)
    for k in range(size):
        code |= data[k : k + len(code)].astype(np.uint64) << np.uint64(8 * k)
    code += np.uint64(size) << np.uint64(60)
    code *= np.uint64(arrays.BASE)
    return (code >> np.uint64(64 - (buckets - 1).bit_length())).astype(np.int64)


def count_features(features: Iterable[tuple[np.ndarray, np.ndarray]], texts: int, buckets: int) -> np.ndarray:
    """A matrix of how often each text has each bucket, from pairs of text numbers and buckets."""
    out = np.zeros(texts * buckets, np.float32)
    for text, bucket in features:
        out += np.bincount(text * buckets + bucket, minlength=len(out)).astype(np.float32)
    return out.reshape(texts, buckets)


def byte_grams(data: np.ndarray, offsets: np.ndarray, sizes: Iterable[int], buckets: int, letters: np.ndarray | None = None) -> np.ndarray:
    """``count_features`` of the byte n-grams of each text, with A-Z in lower case; none spans two texts.

    ``letters`` is a table of the bytes that matter.  Others then count as spaces, and n-grams with more
    than one of them, or nothing else, are left out.
    """
    data = arrays.LOWER[data]
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    if letters is not None:
        other = ~letters[data]
        data = np.where(other, np.uint8(32), data)
        spaces = np.zeros(len(data) + 1, np.int32)
        np.cumsum(other, out=spaces[1:])

    def features():
        for size in sizes:
            bucket = grams(data, size, buckets)
            own = text[: len(bucket)] == text[size - 1 :][: len(bucket)]
            if letters is not None:
                own &= spaces[size:][: len(bucket)] - spaces[: len(bucket)] < min(2, size)
            yield text[: len(bucket)][own], bucket[own]

    return count_features(features(), len(offsets) - 1, buckets)


def to_blocks(sample: pd.DataFrame, text: str = "text", size: int = 1 << 19):
    """The texts of a small table, as ``arrays.blocks`` gives them."""
    import pyarrow as pa

    return arrays.blocks(pa.Table.from_pandas(sample[[text]].reset_index()).to_batches(), text, size)
