"""Quality rules: simple counts, and how well a public tokenizer's vocabulary fits a text.

A vocabulary learned from ordinary text needs few tokens for more of it.  For each document the rules
take the characters per token, the share of tokens that are mere fragments of a character, and the
entropy of the tokens.  What is usual differs between languages and scripts, so each of them gets its
own band for each measure, from the quartiles over all of its documents; a document outside is rejected.

Longer texts use more different tokens, so entropy grows with length, and ever more slowly.  It is taken
as the distance from the language's curve over length; otherwise its band would be as wide as the
difference between short and long texts, and hold nearly all of them.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import arrays
from tidemark.llm.names import put_back, set_apart
from tidemark.llm.stores import store

#: How byte-level vocabularies split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SYMBOLS = arrays.byte_class(*[(ord(c), ord(c)) for c in "#*$%&|<>"])
#: First bytes of the characters of some scripts in UTF-8; everything else beyond ASCII counts as other.
SCRIPTS = {"latin": ((0x41, 0x5A), (0x61, 0x7A), (0xC3, 0xC9)), "greek": ((0xCD, 0xCF),), "cyrillic": ((0xD0, 0xD3),), "semitic": ((0xD6, 0xDB),), "indic": ((0xE0, 0xE0),), "east asian": ((0xE3, 0xED),)}
COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
FERTILITY = "n_tokens long, chars_per_token double, fragment_share double, token_entropy double, script string"


def repeats(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys stand there more than once, and which of them aren't the first of their kind."""
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    many, later = np.zeros(len(key), bool), np.zeros(len(key), bool)
    later[order[1:][same]] = True
    many[order[1:][same]] = many[order[:-1][same]] = True
    return many, later


def counts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The counts of ``COUNTS`` for a block of texts."""
    sums = arrays.prefix_sums(data)
    found = arrays.words(data, offsets, arrays.NOT_SPACE, sums)
    letters = arrays.NOT_SPACE[data] & ((data & 0xC0) != 0x80)

    at, key = found.windows(3)
    many, _ = repeats(arrays.mix(key + found.text[at].astype(np.uint64)))
    repeated = np.zeros(len(found.hash) + 2, bool)
    for k in range(3):
        repeated[at[many] + k] = True

    breaks = np.flatnonzero(data == 10)
    start = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    end = np.sort(np.concatenate([offsets[1:], breaks]))
    filled = np.searchsorted(found.start, end) > np.searchsorted(found.start, start)
    start, end = start[filled], end[filled]
    text = np.searchsorted(offsets, start, "right") - 1
    _, later = repeats(arrays.mix(arrays.span_hash(sums, start, end) + text.astype(np.uint64)))
    return {
        "n_words": np.diff(found.first),
        "word_chars": arrays.per_text(letters, offsets),
        "n_symbols": arrays.per_text(SYMBOLS[data], offsets),
        "n_dup_lines": np.bincount(text[later], minlength=len(offsets) - 1),
        "n_repeat_words": arrays.per_text(repeated[:-2], found.first),
    }


def script(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The script of most letters of each text; ``none`` without letters."""
    names = [*SCRIPTS, "none"]
    each = np.stack([arrays.per_text(arrays.byte_class(*r)[data], offsets) for r in SCRIPTS.values()])
    return np.array(names, object)[np.where(each.max(0) > 0, each.argmax(0), len(names) - 1)]


def measure_texts(docs: DataFrame, vocabulary: str, text: str = "text", drop: tuple[str, ...] = ()) -> DataFrame:
    """Add the columns of ``COUNTS`` and ``FERTILITY`` to each document; null counts as an empty text.

    ``vocabulary`` is a file of byte-level tokens and their ranks.  It is read once, here, and sent to
    the tasks.  A text without tokens has null measures.
    """
    with open(vocabulary, "rb") as lines:
        content = docs.sparkSession.sparkContext.broadcast(lines.read())
    made: dict = {}

    def measure(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> dict:
        if not made:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.value.splitlines())}
            made["encoding"] = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
            made["fragment"] = np.zeros(max(ranks.values()) + 1, bool)
            for token, rank in ranks.items():
                made["fragment"][rank] = not token.decode(errors="ignore")
        n_tokens, fragments, entropy = (np.zeros(rows.num_rows) for _ in range(3))
        for i, x in enumerate(rows.column(text).to_pylist()):
            tokens = made["encoding"].encode_to_numpy(x, disallowed_special=()) if x else ()
            if len(tokens):
                n_tokens[i], fragments[i] = len(tokens), made["fragment"][tokens].sum()
                each = np.unique(tokens, return_counts=True)[1] / len(tokens)
                entropy[i] = -(each * np.log2(each)).sum()
        some = n_tokens > 0
        chars = arrays.per_text((data & 0xC0) != 0x80, offsets)
        value = lambda x: pa.array(x, mask=~some)
        return counts(data, offsets) | {
            "n_tokens": n_tokens.astype(np.int64),
            "chars_per_token": value(chars / np.maximum(n_tokens, 1)),
            "fragment_share": value(fragments / np.maximum(n_tokens, 1)),
            "token_entropy": value(entropy),
            "script": pa.array(script(data, offsets), pa.string()),
        }

    return arrays.with_columns(docs, measure, f"{COUNTS}, {FERTILITY}", text, drop)


#: Smallest half-width of a band, for groups whose documents are all alike.  A rare letter or two are a
#: fiftieth of a short text's tokens; in wrongly decoded text, fragments are a third.
NARROWEST = {"chars_per_token": 0.2, "fragment_share": 0.05, "token_entropy": 0.5}


def _length() -> F.Column:
    """The logarithm of a text's number of tokens, from about the middle of usual lengths."""
    return F.round(F.log2("n_tokens") - 10, 2)


def entropy_curves(docs: DataFrame, group: str) -> DataFrame:
    """For each group ``curve``: the terms of the parabola over ``_length`` that fits the tokens' entropy best."""
    # sums of decimals are exact, so the order of merging doesn't change a curve
    x, y = _length().cast("decimal(4,2)"), F.round("token_entropy", 3).cast("decimal(5,3)")
    powers = [F.lit(1).cast("decimal(1,0)"), x, x * x, x * x * x, x * x * x * x]
    sums = F.array(*[F.sum(v).cast("double") for v in (*powers, y, x * y, x * x * y)])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            means = np.array(rows.column(1).to_pylist()).reshape(-1, 8)
            means /= means[:, :1]
            squares = means[:, np.add.outer(np.arange(3), np.arange(3))]
            # few documents or equal lengths leave terms open, which are then as small as possible
            curve = (np.linalg.pinv(squares, rcond=1e-9, hermitian=True) @ means[:, 5:, None])[:, :, 0]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(curve.tolist(), pa.list_(pa.float64()))], [group, "curve"])

    return docs.where("token_entropy is not null").groupBy(group).agg(sums.alias("sums")).mapInArrow(fit, f"`{group}` string, curve array<double>")


def judge_documents(docs: DataFrame, vocabulary: str, text: str = "text", lang: str = "lang", min_words: int = 50, max_repeated: float = 0.5, width: float = 4.0, drop: tuple[str, ...] = ()) -> DataFrame:
    """Measure each document and add ``base_failed`` and ``kept``.

    The base rules fail texts of fewer than ``min_words`` words, null and empty ones included, and those
    in which more than ``max_repeated`` of the words lie in repeated runs of three.  The others are held
    against the band of their language, or of their script where the language is null: the median and
    ``width`` times the distance between the quartiles to either side.  Bands, and the curves that entropy
    is measured from, come from all documents that pass the base rules.  Repeated rows are judged alike; ``drop`` names columns not needed after.
    """
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    docs, names = set_apart(docs)
    measured = measure_texts(docs.withColumn("_lang", F.col(names[lang]).cast("string")), vocabulary, names[text], tuple(names[c] for c in drop))
    measured = store(measured.withColumn("base_failed", failed).withColumn("_group", F.coalesce("_lang", "script")).drop("_lang"), "measured")

    # stored, these small tables have a known size and are sent to the documents
    curves = store(entropy_curves(measured.where("not base_failed"), "_group"), "curves")
    usual = F.col("curve")[0] + F.col("curve")[1] * _length() + F.col("curve")[2] * _length() * _length()
    measured = measured.join(curves, "_group", "left").withColumn("_entropy", F.col("token_entropy") - usual)
    compared = {m: "_entropy" if m == "token_entropy" else m for m in NARROWEST}

    # rounded, so that few distinct values are counted and the exact quartiles are the same in every run
    quartiles = [F.percentile(F.round(column, 3), [0.25, 0.5, 0.75]).alias(f"_{m}") for m, column in compared.items()]
    bands = store(measured.where("not base_failed").groupBy("_group").agg(*quartiles), "bands")
    inside = F.lit(True)
    for m, least in NARROWEST.items():
        low, middle, high = (F.col(f"_{m}")[i] for i in range(3))
        inside &= F.abs(F.col(compared[m]) - middle) <= F.greatest(F.lit(least), width * (high - low))
    judged = measured.join(bands, "_group", "left").withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(True)))
    return put_back(judged, names, [c.split()[0] for c in f"{COUNTS}, {FERTILITY}".split(", ")] + ["base_failed", "kept"])
