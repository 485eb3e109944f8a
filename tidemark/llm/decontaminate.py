"""Benchmark decontamination: find runs of words that documents share with test items, and cut them out.

Every run of ten words of a benchmark item is a window; an item of fewer words is one window.  The
hashes of all windows go to every task, which scans the word windows of its documents against them
and compares the words themselves wherever a hash is known.  A benchmark with more windows than
``max_windows`` is scanned in parts of that size, one after the other, with the matches so far
written to the shared folder in between; so what is broadcast never exceeds that bound.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import arrays
from tidemark.llm.stores import store

WINDOW_WORDS = 10
MAX_WINDOWS = 2_000_000
MATCHES = "n_words long, matches array<struct<start: int, end: int, item: string>>"


def _index(items: list[tuple[str | None, str | None]], size: int) -> dict[int, dict[int, dict[bytes, list[str | None]]]]:
    """Windows of the items by length in words, then by hash, then by their text: the items that have them."""
    index: dict = defaultdict(lambda: defaultdict(lambda: defaultdict(list)))
    for item, text in items:
        data, offsets = arrays.text_bytes(pa.array([text], pa.string()))
        data = arrays.LOWER[data]
        found = arrays.words(data, offsets, arrays.ALPHANUMERIC)
        n = min(size, len(found.hash))
        for at, key in zip(*found.windows(n)) if n else ():
            owners = index[n][int(key)][_joined(data, found, int(at), n)]
            if item not in owners:
                owners.append(item)
    return {n: {k: dict(v) for k, v in keys.items()} for n, keys in index.items()}


def _joined(data: np.ndarray, found: arrays.Words, at: int, n: int) -> bytes:
    return b" ".join(data[s:e].tobytes() for s, e in zip(found.start[at : at + n], found.end[at : at + n]))


def find_matches(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", window_words: int = WINDOW_WORDS, max_windows: int = MAX_WINDOWS) -> DataFrame:
    """Add ``n_words`` and ``matches`` to each document: word ranges that equal a window of a benchmark item.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z in lower case.  A null or
    empty text has no words and no match, nor has an item without words.  Repeated documents each get
    their own matches, an item listed twice under one id counts once, and an item without an id still
    matches, with a null id.  Columns of the documents with the new names are replaced.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text")).where("text is not null")
    # a word takes two characters with its separator, so this is never below the number of windows
    sized = items.withColumn("windows", F.length("text") / 2 + 1)
    total = sized.agg(F.sum("windows")).first()[0] or 0
    parts = int(total // max_windows) + 1
    found = docs.withColumn("matches", F.lit(None).cast("array<struct<start: int, end: int, item: string>>"))
    for part in range(parts):
        rows = items if parts == 1 else items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part)
        index = docs.sparkSession.sparkContext.broadcast(_index([tuple(r) for r in rows.toLocalIterator()], window_words))
        if part:
            found = store(found, "matches")
        found = _scan(found, index, text)
    return found


def _scan(docs: DataFrame, index, text: str) -> DataFrame:
    keys: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def measure(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> dict:
        if not keys:
            for n, known in index.value.items():
                sorted_keys = np.sort(np.fromiter(known, np.uint64, len(known)))
                seen = np.zeros(1 << 20, bool)
                seen[sorted_keys >> np.uint64(44)] = True
                keys[n] = sorted_keys, seen
        data = arrays.LOWER[data]
        found = arrays.words(data, offsets, arrays.ALPHANUMERIC)
        matches = [list(x) if x else [] for x in rows.column("matches").to_pylist()]
        for n, (known, seen) in keys.items():
            at, key = found.windows(n)
            maybe = seen[key >> np.uint64(44)]
            at, key = at[maybe], key[maybe]
            hit = known[np.minimum(np.searchsorted(known, key), len(known) - 1)] == key
            doc = np.searchsorted(found.first, at[hit], "right") - 1
            for d, a, k in zip(doc.tolist(), at[hit].tolist(), key[hit].tolist()):
                first = a - int(found.first[d])
                for item in index.value[n][k].get(_joined(data, found, a, n), ()):
                    matches[d].append({"start": first, "end": first + n, "item": item})
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("item", pa.string())]))
        return {"n_words": np.diff(found.first), "matches": pa.array(matches, kind)}

    return arrays.with_columns(docs, measure, MATCHES, text)


def hit_words(matches: str = "matches") -> F.Column:
    """How many words of a document lie in any of its matches."""
    return F.size(F.array_distinct(F.flatten(F.transform(matches, lambda m: F.sequence(m.start, m.end - 1))))).cast("long")


def _without_matches(texts: pd.Series, matches: pd.Series) -> pd.Series:
    """The texts without the words in their matches; what stood before and after is set apart by a line break."""

    def cut(text: str | None, spans) -> str | None:
        if text is None:
            return None
        data, offsets = arrays.text_bytes(pa.array([text], pa.string()))
        found = arrays.words(arrays.LOWER[data], offsets, arrays.ALPHANUMERIC)
        kept, last = [], 0
        for span in sorted(spans, key=lambda m: m["start"]):
            start, end = int(found.start[span["start"]]), int(found.end[span["end"] - 1])
            if start > last or not last:
                kept.append(data[last:start].tobytes())
            last = max(last, end)
        kept.append(data[last:].tobytes())
        return b"\n".join(x for x in kept if x.strip()).decode()

    return pd.Series([cut(t, m) for t, m in zip(texts, matches)])


def remove_matches(found: DataFrame, text: str = "text", drop_share: float = 0.5) -> DataFrame:
    """Cut matched words out of the texts, and drop documents of which they make up ``drop_share`` or more.

    Documents without a match, with or without words, come back unchanged.
    """
    hit = F.size("matches") > 0
    cut = F.pandas_udf(_without_matches, "string")(F.when(hit, F.col(text)), F.when(hit, F.col("matches")))
    kept = found.where(~hit | (hit_words() < drop_share * F.col("n_words")))
    return kept.withColumn(text, F.when(hit, cut).otherwise(F.col(text))).drop("matches", "n_words")
