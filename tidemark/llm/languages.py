"""Language identification by the nearest of several centroids for each language.

A text is a vector of TF-IDF weights of its hashed byte n-grams, scaled to length one.  The vectors of
each language's sample are clustered, so that a language written in several manners has a centroid for
each.  A text gets the language of the centroid with the largest cosine, and is rejected when it lies
farther away than nearly all texts that the centroid was made from.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import arrays, samples

BUCKETS, SIZES, CENTROIDS = 4096, (1, 2, 3, 4), 4
UNKNOWN = "und"
ALPHABET = arrays.byte_class((0x61, 0x7A), (0x80, 0xFF))


def _counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How often each text has each n-gram of letters, capital ones with or without an accent as small ones."""
    after = np.append(False, data[:-1] == 0xC3)[: len(data)]  # the bytes of accented Latin letters after the first
    capital = after & (data >= 0x80) & (data <= 0x9E) & (data != 0x97)
    return samples.byte_grams(data + capital * np.uint8(32), offsets, SIZES, BUCKETS, ALPHABET)


def _vectors(data: np.ndarray, offsets: np.ndarray, idf: np.ndarray) -> np.ndarray:
    counts = _counts(data, offsets)
    np.log1p(counts, out=counts)
    counts *= idf
    return counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)


def learn(docs: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id", per_language: int = 1500, rejected: float = 0.001) -> dict:
    """Centroids from about ``per_language`` documents of each language.

    Each language is clustered in a task of its own, and only its centroids come to the driver.  Rows
    without a language or a letter teach nothing.
    """
    sample = samples.labelled_sample(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang")), "lang", per_language, "id").where("text rlike '\\\\p{L}'")

    def holders(batches):
        for _, data, offsets in arrays.blocks(batches, "text", 1 << 20):
            yield pa.RecordBatch.from_pydict({"texts": [len(offsets) - 1], "holders": [(_counts(data, offsets) > 0).sum(0).astype(np.float64)]})

    total, known = 0, np.zeros(BUCKETS)
    for texts, each in sample.select("text").mapInArrow(holders, "texts long, holders array<double>").toLocalIterator():
        total, known = total + texts, known + np.array(each)
    idf = np.log((1 + total) / (1 + known)).astype(np.float32) + np.float32(0.1)

    def cluster(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        x = np.concatenate([_vectors(data, offsets, idf) for _, data, offsets in samples.to_blocks(rows)])
        centres = x[np.linspace(0, len(x) - 1, min(CENTROIDS, len(x))).astype(int)]
        for _ in range(10):
            own = (x @ centres.T).argmax(1)
            centres = np.stack([x[own == k].mean(0) if (own == k).any() else centres[k] for k in range(len(centres))])
            centres /= np.linalg.norm(centres, axis=1, keepdims=True)
        cosine = (x @ centres.T).max(1)
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centre": [c.tolist() for c in centres.astype(float)], "least": float(np.quantile(cosine, rejected))})

    found = sample.groupBy("lang").applyInPandas(cluster, "lang string, centre array<double>, least double").orderBy("lang").collect()
    return {"idf": idf, "centres": np.array([r.centre for r in found], np.float32).reshape(-1, BUCKETS), "lang": [r.lang for r in found], "least": np.array([r.least for r in found])}


def identify(docs: DataFrame, model: dict, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (the cosine to the nearest centroid) and ``rejected`` to each document.

    Null texts, texts without a letter, and all texts if the model has learned no language, get ``und``,
    a score of 0 and are rejected.  Columns of the same names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def measure(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> dict:
        known = shared.value
        letters = np.array([any(map(str.isalpha, x or "")) for x in rows.column(rows.schema.get_field_index(text)).to_pylist()])
        if not len(known["lang"]):
            letters &= False
            best, score = np.zeros(len(letters), int), np.zeros(len(letters))
        else:
            cosine = _vectors(data, offsets, known["idf"]) @ known["centres"].T
            best, score = cosine.argmax(1), cosine.max(1).clip(0, 1).astype(float)
        return {
            "lang_pred": pa.array([known["lang"][b] if ok else UNKNOWN for b, ok in zip(best, letters)], pa.string()),
            "score": np.where(letters, score, 0.0),
            "rejected": np.array([not ok or s < known["least"][b] for b, s, ok in zip(best, score, letters)], bool),
        }

    return arrays.with_columns(docs, measure, "lang_pred string, score double, rejected boolean", text)
