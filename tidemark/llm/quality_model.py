"""A supervised quality classifier on averaged subword embeddings.

Words and the pieces of words are hashed into buckets, each with a learned vector.  A document is the
mean of the vectors of all it contains, and a softmax over that mean gives the classes.  Vectors and
output weights are learned together by stochastic gradient descent on a bounded sample.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import arrays, samples

BUCKETS, PIECES, WIDTH = 8192, (2, 3, 4), 16
#: Counted on top of a text's own words, so that the mean of a very short text says little.
PRIOR_WORDS = 10
#: Stands for any word that only repeats the one before it.
AGAIN = np.uint64(0xA6A1 << 48)


def _means(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text the share of every bucket: half from whole words, half from pieces of two to four bytes."""
    found = arrays.words(arrays.LOWER[data], offsets, arrays.NOT_SPACE)
    text, word = found.text, found.hash.copy()
    word[1:][(found.hash[1:] == found.hash[:-1]) & (text[1:] == text[:-1])] = AGAIN
    words = samples.count_features([(text, (word >> np.uint64(51)).astype(np.int64))], len(offsets) - 1, BUCKETS)
    pieces = samples.byte_grams(data, offsets, PIECES, BUCKETS)
    count = words.sum(1, keepdims=True) + PRIOR_WORDS
    return (words / count + pieces / np.maximum(pieces.sum(1, keepdims=True) * count / np.maximum(count - PRIOR_WORDS, 1), 1)) / 2


def learn(docs: DataFrame, label: str, text: str = "text", doc_id: str = "doc_id", per_label: int = 3000, epochs: int = 12, rate: float = 0.5, batch: int = 64, seed: int = 1) -> dict[str, np.ndarray]:
    """Fit the classifier to about ``per_label`` documents of each label, 0 and 1.

    Both labels weigh the same, however rare one is.  Without documents every score is 0.5.
    """
    sample = samples.labelled_sample(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(label).cast("int").alias("label")), "label", per_label, "id").toPandas()
    random = np.random.default_rng(seed)
    vectors, output = random.normal(0, 1, (BUCKETS, WIDTH)).astype(np.float32), np.zeros((WIDTH, 2), np.float32)
    bias = np.zeros(2, np.float32)
    sample = sample.sort_values("id").sample(frac=1, random_state=seed)
    labels = sample["label"].to_numpy()
    weight = np.array([len(labels) / max(1, 2 * (labels == k).sum()) for k in (0, 1)], np.float32)
    rows = [row for _, data, offsets in samples.to_blocks(sample) for row in _sparse(_means(data, offsets))]
    scale = np.float32(np.sqrt(BUCKETS) / 4)
    for epoch in range(epochs):
        step = np.float32(rate * (1 - epoch / epochs))
        for low in range(0, len(rows), batch):
            own = np.arange(low, min(low + batch, len(rows)))
            x = np.zeros((len(own), BUCKETS), np.float32)
            for i, r in enumerate(own):
                x[i, rows[r][0]] = rows[r][1]
            hidden = scale * (x @ vectors)
            error = _softmax(hidden @ output + bias)
            error[np.arange(len(own)), labels[own]] -= 1
            error *= weight[labels[own]][:, None] / len(own)
            back = error @ output.T
            output -= step * hidden.T @ error
            bias -= step * error.sum(0)
            vectors -= step * scale * (x.T @ back)
    return {"vectors": scale * vectors, "output": output, "bias": bias}


def _sparse(means: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    return [(at := np.flatnonzero(row), row[at]) for row in means]


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def score(docs: DataFrame, model: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """Add ``score``, the probability of label 1, in place of any column of that name; null counts as an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast({"output": model["vectors"] @ model["output"], "bias": model["bias"]})

    def measure(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> dict:
        return {"score": _softmax(_means(data, offsets) @ shared.value["output"] + shared.value["bias"])[:, 1].astype(np.float64)}

    return arrays.with_columns(docs, measure, "score double", text)
