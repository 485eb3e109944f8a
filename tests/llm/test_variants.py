"""Spelling variants, fingerprints and vector codes on small made-up tables, against plain Python versions."""

import hashlib
import os
import random
import sys

import numpy as np
import pytest

sys.path.insert(0, os.path.dirname(__file__))
import brute_force

from tidemark.llm import simhash, skew, spelling, vector_codes


def test_spelling_variants(spark):
    dice = random.Random(1)
    words = ["".join(dice.choices("abcdeéÿ÷", k=dice.randrange(6, 10))) for _ in range(40)]
    texts = []
    for word in words * 8:
        at = dice.randrange(len(word))
        wrong = dice.choice([word[:at] + word[at + 1 :], word[:at] + "b" + word[at:], word[:at] + "c" + word[at + 1 :]])
        texts.append(" ".join([word.upper() if at == 0 else word] * dice.choice([1, 3, 30]) + [wrong, wrong + "-" + wrong]))
    texts += ["leading leading leading"] + ["aaaaaaa aaaaaaaa " * 2, "aaaaaaaaa " * 25, "aaaaaaaaaa " * 300]  # each the form of the one before
    texts += [None, "", " \n", "ﬁnancial ﬁnancial", "Ωmega1234567"]
    docs = spark.createDataFrame([(t, 1, "clash") for t in texts], "text string, n int, word string").repartition(3)
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(docs).collect()}
    assert found == brute_force.spelling_variants(texts)
    assert found["aaaaaaaa"][:2] == ("aaaaaaaaa", "aaaaaaaaaa")
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


@pytest.mark.parametrize("group", [2000, 3])
def test_fingerprints_that_differ_in_few_bits(spark, monkeypatch, group):
    monkeypatch.setattr(simhash, "GROUP", group)  # groups of more than three are split again and again
    dice = random.Random(2)
    word = lambda: "".join(dice.choices("abcdeé", k=4))
    texts = [None, "", "\t ", "One", "one two", "one  TWO\nthree", "x " * 500]
    for _ in range(12):
        base = [word() for _ in range(150)]
        texts += [" ".join([word() if dice.random() < share else w for w in base]) for share in (0, 0, 0.01, 0.02, 0.05, 0.1)]
    docs = spark.createDataFrame([(i + 5, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string").repartition(4)
    prints = {i + 5: brute_force.fingerprint(t) for i, t in enumerate(texts)}
    groups = brute_force.linked_fingerprints(prints)
    found = simhash.near_duplicates(docs.union(docs), shingle_words=3).collect()
    assert len(found) == 2 * len(texts)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {d: (f"{prints[d]:016x}", groups[d]) for d in prints}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    no_ids = simhash.near_duplicates(spark.createDataFrame([(None, "one two"), (7, "ONE two"), (None, "other")], "doc_id long, text string")).collect()
    assert sorted((r.component_id or 0) for r in no_ids) == [0, 7, 7]


def test_radii_find_every_pair_and_avoid_common_values(spark):
    dice = np.random.default_rng(3)
    values = np.where(dice.random(3000) < 0.5, 0, dice.integers(0, 1 << 21, 3000)) | dice.integers(0, 1 << 42, 3000) << 21
    nodes = spark.createDataFrame([(i, int(v)) for i, v in enumerate(values)], "node long, fingerprint long")
    parts = [np.arange(21), np.arange(21, 42), np.arange(42, 64)]
    near = simhash.count_near_values(nodes, parts, 3)
    radii = simhash.choose_radii(values, parts, near, 3000, 3)
    assert ((radii + 1).sum(1) == 4).all()
    assert (radii[values % (1 << 21) == 0, 0] == -1).all()  # half of all fingerprints have this value in the first part


def test_vector_codes(spark):
    dice = random.Random(4)
    rows = [(i, [dice.gauss(i % 3, 1) for _ in range(16)], i % 3 or None) for i in range(300)]
    rows += [(300 + i, rows[i % 7][1], 5) for i in range(20)]
    rows += [(-3, None, 1), (-2, [None] * 16, 1), (-1, [float("nan")] * 16, 1), (900, [float("inf")] * 16, 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(4)
    expected, books = brute_force.vector_codes({i: v for i, v, _ in rows})
    found = vector_codes.compress(vectors).collect()
    assert {r.vec_id: (r.code, r.error) for r in found} == expected
    label = {i: y for i, _, y in rows}
    assert all(r.label_error == sum(e for i, (_, e) in expected.items() if label[i] == label[r.vec_id]) for r in found)
    assert {r.codebooks_sha256 for r in found} == {hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()}
    assert vector_codes.compress(vectors.limit(0)).count() == 0
    odd = spark.createDataFrame([(1, [1.0], None), (1, [1e30] * 3, None), (None, [], 2)], "vec_id long, embedding array<float>, label int")
    assert vector_codes.compress(odd).count() == 3


def test_nearest_entry_is_the_first_of_equally_near_ones():
    dice = np.random.default_rng(5)
    points, entries = dice.integers(-3, 3, (500, 4)), dice.integers(-3, 3, (16, 4))
    distance = ((points[:, None] - entries) ** 2).sum(2)
    index, best = vector_codes.nearest(points, entries)
    assert (index == distance.argmin(1)).all() and (best == distance.min(1)).all()


def test_join_with_a_key_that_most_rows_have(spark):
    rows = spark.createDataFrame([(1 if i % 3 else i, i) for i in range(3000)], "key long, row long")
    lookup = rows.groupBy("key").count().withColumnRenamed("count", "n").where("key != 3")
    found = skew.join_once_per_key(rows, lookup, "key", "n").collect()
    assert len(found) == 2999 and all(r.n == (2000 if r.key == 1 else 1) for r in found)
    assert [r.row for r in skew.leave_out_keys(rows, lookup, "key", "n").collect()] == [3]
