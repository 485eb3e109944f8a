"""The corpus pipeline as a whole, and odd inputs of its operators."""

import os
import random
import sys
import time

import numpy as np
import pyarrow as pa
import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))
import corpus_pipeline

from tidemark.llm import arrays, html_text, languages, mixing, repeated_passages, toxicity

#: Names that operators use for columns of their own.
CLASHING = ("n_words", "matches", "version", "node", "starts", "counts", "curve", "kept", "_group", "text_", "copies")


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    dice = random.Random(6)
    words = ["".join(dice.choices("aeiounrstl", k=dice.randrange(2, 9))) for _ in range(900)]
    prose = lambda n: " ".join(dice.choices(words, k=n))
    shared, item = prose(60), prose(30)
    texts = [prose(200) for _ in range(40)]
    texts += [texts[0], texts[1] + " more", f"{prose(150)} {shared}", f"{prose(150)} {shared} {prose(9)}", f"{prose(150)} {item} {prose(40)}", None, "", "few words"]
    rows = [(i, t, "xx" if i % 2 else None, f"s{i % 3}" if i % 7 else None, len(t or ""), *CLASHING) for i, t in enumerate(texts)]
    rows += rows[5:7]  # repeated rows
    folder = str(tmp_path_factory.mktemp("tables"))
    columns = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHING)
    spark.createDataFrame(rows, columns).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts, shared, item


def test_each_stage_acts_and_leaves_other_columns_alone(spark, data_dir):
    folder, texts, shared, item = data_dir
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = stage(spark, docs, folder).cache()
        rows = docs.collect()
        left[name] = {r.doc_id: r.text for r in rows}
        assert name == "source mix" or docs.columns == columns
        assert all(r[c] == c for r in rows for c in CLASHING if c != "copies")
        assert stage(spark, docs.limit(0), folder).count() == 0
    assert left["quality rules"].keys() == set(range(45))
    assert left["near-duplicates"].keys() == set(range(45)) - {40, 41}
    assert shared in left["repeated passages"][42] and shared not in left["repeated passages"][43]
    assert item not in left["benchmark passages"][44] and left["benchmark passages"][7] == texts[7]
    assert set(left["source mix"]) <= set(left["benchmark passages"]) and all(r.copies > 0 and r.taken == r.copies * r.size for r in rows)
    assert corpus_pipeline.run(spark, folder).count() == len(rows)


def test_passages_of_rows_that_share_an_id(spark):
    dice = random.Random(9)
    text = lambda n: "".join(dice.choices("abcdef ", k=n))
    first, second = text(200), text(200)
    rows = [(1, first), (2, text(90) + first[20:120]), (2, second), (2, second), (3, second[:80])]
    found = repeated_passages.cut_repeats(repeated_passages.find_repeats(spark.createDataFrame(rows, "doc_id long, text string"))).collect()
    assert sorted((r.doc_id, r.n_removed) for r in found) == [(1, 0), (2, 0), (2, 0), (2, 100), (3, 80)]


def test_clauses_are_scored_by_their_pattern():
    lexicon = {4: (toxicity._split(*arrays.text_bytes(pa.array(["zorgful"])))[2][:, 0], np.array([2.0]))}  # a made-up insult

    def pattern(text):
        found = toxicity._patterns(*arrays.text_bytes(pa.array([text])), lexicon, toxicity.grammar())
        return set(np.flatnonzero(found[0, :32]).tolist())

    insult, threat, not_meant, quoted, target = (1 << i for i in range(5))
    assert pattern("What a ZORGFUL day. Nothing here.") == {insult}
    assert pattern("you are zorgful, all of you") == {insult | target}
    assert pattern("That isn't zorgful") == pattern("That isn’t zorgful") == pattern("it is not so zorgful") == {not_meant}
    assert pattern("he said they were zorgful") == {quoted | target}
    assert pattern("won the game, t and zorgful") == pattern("don zorgful") == {insult}  # pieces of n't aren't negations
    assert pattern("I will destroy you") == {threat | target} and pattern("destroyers sail") == set()
    assert pattern("not now. zorgful") == {insult}  # a negation ends with its clause


def test_texts_without_a_letter_have_no_language(spark):
    docs = spark.createDataFrame([(i, t, "xx") for i, t in enumerate(["some words here"] * 9 + ["½ ² Ⅷ 12", "_", None])], "doc_id long, text string, lang string")
    found = languages.identify(docs, languages.learn(docs)).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {i: "xx" if i < 9 else "und" for i in range(12)}


def test_many_short_texts_make_small_blocks():
    batch = pa.RecordBatch.from_pydict({"text": ["ab"] * 5000})
    blocks = list(arrays.blocks([batch], "text"))
    assert max(len(offsets) - 1 for _, _, offsets in blocks) == arrays.BLOCK_TEXTS and sum(rows.num_rows for rows, _, _ in blocks) == 5000


def test_broken_pages_take_time_in_proportion_to_their_length():
    start = time.time()
    for page in ("<div class=x " * 80_000, "<div>" * 200_000, "<p><table><tr><td>" + "<div></span>" * 80_000, "<a \">'" * 150_000):
        html_text.parse(page)
    assert time.time() - start < 20


def test_sources_that_share_no_document_are_filled_at_once():
    sizes = {f"s{i:05}": i % 50 for i in range(10_000)}
    targets = mixing.share_targets(sizes, (5, 2, 1))
    start = time.time()
    taken = mixing.route({(s,): n for s, n in sizes.items()}, targets)
    assert time.time() - start < 5 and all(taken[(s,)] == min(round(targets[s]), 3 * sizes[s]) for s in sizes)


def test_many_sources_that_share_documents_are_filled_in_seconds():
    own = {(f"s{i:05}",): 50 + i % 90 for i in range(10_000)}
    shared = {(f"s{i:05}", f"s{(7 * i + 1) % 10_000:05}"): 1 + i % 40 for i in range(10_000) if (6 * i + 1) % 10_000}
    sizes = {s: n for (s,), n in own.items()}
    for p, n in shared.items():
        for s in p:
            sizes[s] += n
    targets = mixing.share_targets(sizes, (5, 2, 1))
    start = time.time()
    taken = mixing.route(own | shared, targets)
    assert time.time() - start < 20
    assert all(0 <= taken[p] <= 3 * n for p, n in (own | shared).items()) and sum(taken.values()) <= sum(map(round, targets.values()))


def test_the_flow_costs_no_more_than_any_other():
    patterns, targets = {("a",): 2, ("a", "b"): 3, ("b", "c"): 1}, {"a": 6, "b": 4, "c": 2}
    taken = mixing.route(patterns, targets)
    cost = lambda size, n: sum(max(0, n - again * size) for again in (1, 2))
    options = {}
    for a in range(7):
        for ab in range(10):
            for bc in range(4):
                fits = any(a + x <= 6 and (ab - x) + y <= 4 and bc - y <= 2 for x in range(ab + 1) for y in range(bc + 1))
                if fits:
                    options[a, ab, bc] = (-(a + ab + bc), cost(2, a) + cost(3, ab) + cost(1, bc))
    assert options[tuple(taken.values())] == min(options.values())


