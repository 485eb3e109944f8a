"""Spelling variants: words of a corpus that one edit sets apart, each led back to its commonest form.

Comparing all words with all others is out of the question, and so is looking up everything one edit away
from each word: a letter can become any of about sixty.  So letters are first reduced to a few symbols.
Words one edit apart have reduced words at most one edit apart, and there are few of those to look up.
What is found is then compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import arrays
from tidemark.llm.stores import store

LETTERS = r"[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: More symbols let fewer unlike words meet, but there is more to look up for each word.
SYMBOLS = 6


def count_words(docs: DataFrame, text: str = "text", shortest: int = 7, least: int = 2) -> DataFrame:
    """``word`` and ``n``: the runs of at least ``shortest`` letters, A-Z in lower case, that occur ``least`` times or more.

    Letters are those of Latin-1; any other character ends a word.  Null and empty texts have no words.
    """
    runs = F.regexp_extract_all(F.col(text), F.lit(f"{LETTERS}{{{shortest},}}"), F.lit(0))
    raw = docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return raw.groupBy(F.translate("word", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def reduce_letters(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length: which words have it, and their symbols, one row a word."""
    codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    sizes = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    start = np.cumsum(sizes) - sizes
    symbols = (arrays.mix(codes.astype(np.uint64)) % np.uint64(SYMBOLS)).astype(np.int64)
    for size in np.unique(sizes):
        own = np.flatnonzero(sizes == size)
        yield own, symbols[start[own][:, None] + np.arange(size)]


def _keys(symbols: np.ndarray) -> np.ndarray:
    """The term that each symbol adds to the key of its reduced word; keys are sums modulo 2**64."""
    return (symbols.astype(np.uint64) + np.uint64(1)) * arrays.powers(arrays.BASE, symbols.shape[1])


def reduced_word(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word with the key of its reduced word."""
    for batch in batches:
        key = np.zeros(batch.num_rows, np.uint64)
        for own, symbols in reduce_letters(batch["word"]):
            key[own] = _keys(symbols).sum(1, dtype=np.uint64)
        yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), batch["word"], batch["n"]], ["key", "near", "near_n"])


def neighbourhood(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word with the keys of all reduced words that are the same as its own or one edit away.

    Of two words that differ in length the longer one looks for the shorter, and of two that differ in a
    symbol the one with the smaller symbol looks for the other, so each pair is found once.  ``same`` marks
    the word's own reduced word, through which two words find each other.
    """
    for batch in batches:
        for own, symbols in reduce_letters(batch["word"]):
            terms, size = _keys(symbols), symbols.shape[1]
            up_to = np.cumsum(terms, 1, dtype=np.uint64)
            whole, power = up_to[:, -1], arrays.powers(arrays.BASE, size)
            row, key = [np.arange(len(own))], [whole]
            for step in range(1, SYMBOLS):
                at, position = np.nonzero(symbols + step < SYMBOLS)
                row.append(at)
                key.append(whole[at] + np.uint64(step) * power[position])
            # leaving out any of several equal symbols in a row gives the same reduced word
            at, position = np.nonzero(np.diff(symbols, axis=1, prepend=-1))
            before = up_to[at, position] - terms[at, position]
            row.append(at)
            key.append(before + (whole[at] - up_to[at, position]) * np.uint64(arrays.INVERSE))
            rows, keys = own[np.concatenate(row)], np.concatenate(key)
            same = np.arange(len(rows)) < len(own)
            found = [pa.array(keys.view(np.int64)), batch["word"].take(pa.array(rows)), batch["n"].take(pa.array(rows)), pa.array(same)]
            yield pa.RecordBatch.from_arrays(found, ["key", "word", "n", "same"])


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all pairs that one inserted, deleted or replaced letter sets apart, both ways round."""
    looked_up = words.mapInArrow(neighbourhood, "key long, word string, n long, same boolean")
    pairs = looked_up.join(words.mapInArrow(reduced_word, "key long, near string, near_n long"), "key")
    pairs = pairs.where("(not same or word < near) and levenshtein(word, near, 1) = 1")
    both = F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(both))


def follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word reached from each ``word`` by going from ``word`` to ``form`` again and again.

    Each round goes twice as far.  A form is several times as common as its word, so chains are short and end.
    """
    reached = store(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        reached = store(reached.select("word", "root").join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        if reached.where("moved").isEmpty():
            return reached.drop("moved")


def spelling_variants(docs: DataFrame, text: str = "text", shortest: int = 7, least: int = 2, times: int = 10) -> DataFrame:
    """Each word of the texts with its usual form: ``word, form, root, n, n_near, form_n``.

    Two words are near if they differ by one inserted, deleted or replaced letter.  A word's form is its
    commonest near word, if that is at least ``times`` as common as the word itself; of equally common ones
    the first in code-point order.  ``root`` is where forms lead in the end, the word itself if it has none.
    Words come from :func:`count_words`; ``n_near`` counts all near words.  Without words there are no rows.
    """
    words = store(count_words(docs, text, shortest, least), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    usual = -F.col("best.less") >= times * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")
    )
    found = store(found, "variants")
    roots = follow(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
