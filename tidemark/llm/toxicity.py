"""Toxicity by a weighted grammar of finite-state transducers over the clauses of a text.

A lexicon gives each word a symbol: insult, threat, target, negation, reported speech, or none.  One
transducer marks insults and threats that a negation governs, the next marks those in reported speech,
and the last one gathers what a clause holds.  Composed into a single table, they read a clause word by
word and tell its pattern.  Insulting word beginnings and the weight of every pattern are learned from
labelled documents; a document's score comes from its clauses, not from single words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import arrays, samples

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, END, NOT_MEANT, QUOTED = range(9)
#: Words of English, German, French and Spanish with a part in the grammar.
WORDS = {
    THREAT: "kill hurt destroy punch stab shoot burn beat töten schlagen verletzen vernichten umbringen tuer frapper détruire brûler matar golpear destruir quemar",
    TARGET: "you your he she they them his her their these those du dich dein ihr euch sie tu toi vous ton votre ils elles tú usted vosotros ellos ellas",
    NEGATION: "not no never neither nor don't doesn't didn't isn't aren't wasn't weren't won't can't couldn't wouldn't shouldn't haven't hasn't nicht kein keine nie niemals ne pas jamais non nunca jamás ni",
    REPORT: "said says called wrote claimed reported quoted sagte sagt nannte schrieb dit écrit appelé dijo dice llamó escribió",
}
CLAUSE_ENDS = arrays.byte_class(*[(ord(c), ord(c)) for c in ".,;:!?\n"])
#: Characters in the word beginnings that are learned.
LENGTHS = (4, 5, 6, 7, 8)
#: Takes the place of the apostrophe in n't, which is part of the word; no text has this byte.
INNER = 0xFF


@dataclass
class Transducer:
    """``step`` and ``out`` have the next state and the symbol written, for each state and symbol read."""

    step: np.ndarray
    out: np.ndarray

    def then(self, other: Transducer) -> Transducer:
        """The transducer that reads what this one reads and writes what ``other`` makes of it."""
        n, m = len(self.step), len(other.step)
        first, second = np.divmod(np.arange(n * m), m)
        written = self.out[first]
        return Transducer(self.step[first] * m + other.step[second[:, None], written], other.out[second[:, None], written])


def _copying(states: int) -> Transducer:
    symbols = np.arange(QUOTED + 1)
    return Transducer(np.repeat(np.arange(states)[:, None], len(symbols), 1), np.repeat(symbols[None], states, 0))


def grammar(reach: int = 3) -> Transducer:
    """The composed grammar; a clause's last symbol writes its pattern, a set of bits.

    A negation governs the next ``reach`` words, and reported speech lasts to the clause's end.
    """
    negation = _copying(reach + 1)
    for state in range(reach + 1):
        negation.step[state] = max(0, state - 1)
        negation.step[state, NEGATION] = reach
        negation.step[state, END] = 0
        if state:
            negation.out[state, [INSULT, THREAT]] = NOT_MEANT
    report = _copying(2)
    report.step[:, REPORT], report.step[:, END] = 1, 0
    report.out[1, [INSULT, THREAT]] = QUOTED
    gather = _copying(32)
    gather.out[:] = 0
    for bit, symbol in enumerate((INSULT, THREAT, NOT_MEANT, QUOTED, TARGET)):
        gather.step[:, symbol] = np.arange(32) | 1 << bit
    gather.out[:, END], gather.step[:, END] = np.arange(32), 0
    return negation.then(report).then(gather)


def _beginnings(data: np.ndarray, found: arrays.Words, sums: np.ndarray) -> np.ndarray:
    """For each word and each of ``LENGTHS`` a hash of that many first characters; a shorter word is a kind of its own."""
    characters = np.append(np.flatnonzero((data & 0xC0) != 0x80), np.full(max(LENGTHS), len(data)))
    first = np.searchsorted(characters, found.start)
    out = np.zeros((len(first), len(LENGTHS)), np.uint64)
    for i, length in enumerate(LENGTHS):
        end = characters[first + length]
        out[:, i] = arrays.span_hash(sums, found.start, np.minimum(end, found.end)) + (end > found.end).astype(np.uint64)
    return out


def _split(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, arrays.Words, np.ndarray]:
    """The text in lower case, its words, and their beginnings."""
    data = arrays.LOWER[data]
    inner = np.flatnonzero((data[1:-1] == ord("'")) & (data[:-2] == ord("n")) & (data[2:] == ord("t"))) + 1
    data[inner] = INNER
    sums = arrays.prefix_sums(data)
    found = arrays.words(data, offsets, arrays.ALPHANUMERIC, sums)
    return data, found, _beginnings(data, found, sums)


def _listed(words: str) -> np.ndarray:
    """Hashes of the words of a list, with either form of the apostrophe."""
    return _split(*arrays.text_bytes(pa.array([*words.split(), *words.replace("'", "’").split()], pa.string())))[1].hash


def _lexicon(codes: list[np.ndarray], toxic: np.ndarray, least_ratio: float) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Word beginnings by length, the shortest possible, that toxic texts have ``least_ratio`` times as often as others.

    Each has a weight, the logarithm of that ratio.

    Among many words some are in toxic texts alone by chance.  So that this is unlikely for any of them,
    the likelihood ratio against an even spread must exceed their number.
    """
    share = (toxic.sum() + 1) / (len(toxic) + 2)
    text, code = np.repeat(np.arange(len(codes)), [len(c) for c in codes]), np.concatenate([*codes, np.zeros((0, len(LENGTHS)), np.uint64)])
    lexicon: dict = {}
    for column, length in enumerate(LENGTHS):
        if column:
            fresh = ~np.isin(code[:, column - 1], lexicon[LENGTHS[column - 1]][0])
            text, code = text[fresh], code[fresh]
        cut = code[:, column]
        order = np.lexsort((text, cut))
        cut, own = cut[order], text[order]
        once = np.append(True, (cut[1:] != cut[:-1]) | (own[1:] != own[:-1]))[: len(cut)]  # a text counts once
        names, number = np.unique(cut[once], return_inverse=True)
        bad = np.bincount(number, toxic[own[once]], len(names))
        good = np.bincount(number, minlength=len(names)) - bad
        ratio = (bad + 0.1) / (toxic.sum() + 1) * ((~toxic).sum() + 1) / (good + 0.1)
        each = bad + good
        surprise = bad * np.log(np.maximum(bad, 1) / (each * share)) + good * np.log(np.maximum(good, 1) / (each * (1 - share)))
        found = (ratio >= least_ratio) & (surprise > np.log(len(names) + 1))
        lexicon[length] = names[found], np.log(ratio[found])
    return lexicon


def _patterns(data: np.ndarray, offsets: np.ndarray, lexicon: dict, table: Transducer) -> np.ndarray:
    """For each text the weight of its clauses by pattern, and last their weight for its length.

    A clause weighs as much as its heaviest word.
    """
    data, found, code = _split(data, offsets)
    symbol, heavy = np.zeros(len(code), np.int64), np.ones(len(code))
    for kind, listed in WORDS.items():
        symbol[np.isin(found.hash, _listed(listed))] = kind
    for length, (known, weight) in lexicon.items():
        if len(known):
            cut = code[:, LENGTHS.index(length)]
            at = np.minimum(np.searchsorted(known, cut), len(known) - 1)
            hit = known[at] == cut
            symbol[hit], heavy[hit] = INSULT, weight[at[hit]]
    ends = np.zeros(len(data) + 1, np.int64)
    np.cumsum(CLAUSE_ENDS[data], out=ends[1:])
    text = found.text
    clause = ends[found.start] + text  # ends and texts before it: a number that changes with every clause
    first = np.flatnonzero(np.diff(clause, prepend=-1))
    last = np.append(first[1:], len(clause))
    out = np.zeros((len(offsets) - 1, 33))
    hot = np.add.reduceat((symbol == INSULT) | (symbol == THREAT), first, dtype=np.int64) > 0 if len(first) else np.zeros(0, bool)
    for a, b in zip(first[hot], last[hot]):
        state = 0
        for s in symbol[a:b].tolist():
            state = table.step[state, s]
        out[text[a], table.out[state, END]] += heavy[a:b].max()
    clauses = np.bincount(text[first], minlength=len(out))
    out[:, 32] = out.sum(1) / np.sqrt(clauses + 1)
    return np.log1p(out)


def learn(docs: DataFrame, label: str, text: str = "text", doc_id: str = "doc_id", per_label: int = 3000, least_ratio: float = 4.0) -> dict:
    """Learn the insulting word beginnings and the patterns' weights from about ``per_label`` documents of each label.

    Without documents of both labels nothing is known to be insulting, and every score is near 0.
    """
    sample = samples.labelled_sample(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(label).cast("int").alias("label")), "label", per_label, "id").toPandas()
    sample = sample.sort_values("id")
    toxic = sample["label"].to_numpy() == 1
    codes: list[np.ndarray] = []
    for _, data, offsets in samples.to_blocks(sample):
        _, found, code = _split(data, offsets)
        # the longest beginning decides the others
        codes += [c[np.unique(c[:, -1], return_index=True)[1]] for c in np.split(code, found.first[1:-1])]
    lexicon = _lexicon(codes, toxic, least_ratio)
    table = grammar()
    x = np.concatenate([_patterns(data, offsets, lexicon, table) for _, data, offsets in samples.to_blocks(sample)] or [np.zeros((0, 33))])
    weight, bias = np.zeros(33), -3.0
    for _ in range(500):  # logistic regression, all documents at once
        error = 1 / (1 + np.exp(-(x @ weight + bias))) - toxic
        weight -= 2.0 * (x.T @ error / max(1, len(x)) + 1e-4 * weight)
        bias -= 2.0 * error.mean() if len(x) else 0
    return {"lexicon": lexicon, "weight": weight, "bias": float(bias)}


def score(docs: DataFrame, model: dict, text: str = "text") -> DataFrame:
    """Add ``score``, from 0 to 1, in place of any column of that name; null counts as an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    table = grammar()

    def measure(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> dict:
        found = _patterns(data, offsets, shared.value["lexicon"], table)
        return {"score": 1 / (1 + np.exp(-(found @ shared.value["weight"] + shared.value["bias"])))}

    return arrays.with_columns(docs, measure, "score double", text)
