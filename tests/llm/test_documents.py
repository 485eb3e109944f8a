"""The operators on small made-up tables, against plain Python versions or known answers."""

import os
import random
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))
import brute_force

from tidemark.llm import decontaminate, html_text, languages, minhash, mixing, quality_model, quality_rules, repeated_passages, toxicity, url_rules

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


@pytest.fixture(scope="module")
def texts():
    """Random texts with copies, near copies and shared passages, and odd ones."""
    dice = random.Random(3)
    word = lambda: "".join(dice.choice("abcdeé") for _ in range(dice.randrange(1, 7)))
    base = [" ".join(word() for _ in range(120)) for _ in range(12)]
    shared = " ".join(word() for _ in range(30))
    out = list(base)
    for text in base[:6]:
        for changes in (0, 1, 3, 12):
            words = text.split()
            for _ in range(changes):
                words[dice.randrange(len(words))] = word()
            out.append(" ".join(words))
        out.append(text[:200] + " " + shared + "\n" + shared + text[300:])
    return [*out, None, "", "  \n", "One", "one two", "a" * 3000, "a" * 2990, "x y " * 400, "éé" * 60, "#!? &<b> |"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, None if i % 5 == 0 else f"s{i % 4}", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_decontamination(docs, texts, spark):
    items = [(1, " ".join(texts[0].split()[20:45])), (2, "one"), (3, None), (4, ""), (2, "one"), (None, "two")]
    found = decontaminate.find_matches(docs, spark.createDataFrame(items, "item_id long, text string"))
    in_parts = decontaminate.find_matches(docs, spark.createDataFrame(items, "item_id long, text string"), max_windows=10)
    expected = brute_force.benchmark_overlap(enumerate(texts), [i for i in items if i[1]])
    for result in (found, in_parts):
        for r in result.select("doc_id", "n_words", decontaminate.hit_words().alias("hit")).collect():
            assert (r.n_words, r.hit) == expected[r.doc_id][:2]
    left = {r.doc_id: r.text for r in decontaminate.remove_matches(found).collect()}
    assert items[0][1] not in left[0] and left[7] == texts[7]


def test_near_duplicates(docs, texts):
    expected = brute_force.near_duplicates(enumerate(texts))
    found = minhash.near_duplicates(docs, shingle_words=3, least=0.85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected
    assert minhash.near_duplicates(docs.limit(0)).count() == 0
    doubled = minhash.drop_near_duplicates(docs.union(docs), shingle_words=3, least=0.85)
    assert sorted(r.doc_id for r in doubled.collect()) == sorted(d for d, (_, first) in expected.items() if d == first)


def test_near_duplicates_are_found_at_any_similarity(spark):
    dice = random.Random(11)
    word = lambda: "".join(dice.choices("abcdefgh", k=6))
    rows = []
    for i in range(400):
        words = [word() for _ in range(100)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[:76] + [word() for _ in range(24)]))]  # 76 of 124 in common
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=1, least=0.6).collect()
    assert all(r.component_id == r.doc_id // 2 * 2 for r in found)


def test_many_near_copies_meet_without_pairing_all_blocks(spark, monkeypatch):
    dice = random.Random(13)
    word = lambda: "".join(dice.choices("abcdefgh", k=5))
    base = [word() for _ in range(150)]
    change = lambda words, n: [word() if i in at else w for at in [set(dice.sample(range(150), n))] for i, w in enumerate(words)]
    texts = [" ".join(change(base, 2)) for _ in range(300)]
    apart = change(base, 11)  # roughly alike, but only similar enough to one another
    texts += [" ".join(change(apart, 1)) for _ in range(12)]
    monkeypatch.setattr(minhash, "BLOCK_DOCS", 20)
    sent, compare = [], minhash._links_in_units
    monkeypatch.setattr(minhash, "_links_in_units", lambda texts, *a: sent.append(texts.selectExpr("sum(size(units))").first()[0]) or compare(texts, *a))
    found = minhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), shingle_words=3, least=0.85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force.near_duplicates(enumerate(texts))
    assert sum(sent) < 4 * len(texts)


def test_repeated_passages(docs, texts):
    found = repeated_passages.cut_repeats(repeated_passages.find_repeats(docs)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found} == brute_force.repeated_spans(list(enumerate(texts)))
    assert repeated_passages.find_repeats(docs.limit(0)).count() == 0


def test_quality_counts(docs, texts):
    found = quality_rules.judge_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).collect()
    for r in found:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute_force.counts(texts[r.doc_id])


def test_quality_bands_hold_for_texts_of_any_length(spark):
    dice = random.Random(7)
    words = ["".join(dice.choices("aeioulnrst", k=dice.randrange(2, 9))) for _ in range(3000)]
    prose = lambda n: " ".join(words[int(3000 * dice.random() ** 2)] for _ in range(n))
    usual = [prose(int(60 * 2 ** (i / 40))) for i in range(240)]
    monotonous = [" ".join(dice.choices(words[100 : 100 + n // 10], k=n)) for n in (250, 500, 1000)]
    garbled = "".join(chr(dice.randrange(0x1400, 0x1600)) if dice.random() < 0.1 else c for c in prose(300))  # damage made up for the test
    docs = spark.createDataFrame([(i, t, "xx") for i, t in enumerate([*usual, *monotonous, garbled])], "doc_id long, text string, lang string")
    found = quality_rules.judge_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).collect()
    assert {r.doc_id for r in found if not r.kept} == {240, 241, 242, 243}


def test_url_rules(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en", "block"), ("a.example.com", "/en/x", "allow"), ("a.example.com", "/en/x", "block")]
    urls = [None, "", "no scheme", "http://EXAMPLE.com/en/1?q", "https://a.example.com/en/x#y", "http://notexample.com/en", "http://b.org", "x://com", "http://example.com/en/1?q"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)] * 2, "page_id long, url string")
    found = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"), ["page_id"]).collect()
    assert len(found) == 2 * len(urls)
    for r in found:
        host, path, rule, verdict = brute_force.url_verdict(urls[r.page_id], rules)
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict or "allow")


@pytest.mark.parametrize("patterns", [50_000, 0])
def test_mixing(spark, monkeypatch, patterns):
    monkeypatch.setattr(mixing, "BROADCAST_PATTERNS", patterns)
    assert mixing.share_targets({"a": 10, "b": 100, None: 100}, (5, 2, 1)) == {"a": 30.0, "b": 120.0, None: 60.0}
    taken = mixing.route({("a",): 10, ("a", "b"): 10, ("b",): 10}, {"a": 20, "b": 10})
    assert taken == {("a",): 10, ("a", "b"): 10, ("b",): 10}  # nothing is repeated while fresh text is left
    docs = spark.createDataFrame([(i, "a" if i % 2 else None, i % 7) for i in range(400)], "doc_id long, source string, size long")
    found = mixing.mix_sources(docs, (5, 1)).collect()
    for source in ("a", None):
        own = [r for r in found if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 6 and max(r.copies for r in own) <= 3
    assert mixing.mix_sources(docs.limit(0), (5, 1)).count() == 0


def test_classifiers_learn_what_sets_labels_apart(spark):
    dice = random.Random(5)
    rows = []
    for i in range(400):
        words = [dice.choice("river stone cloud green table window garden".split()) for _ in range(30)]
        if i % 2:
            words[dice.randrange(30)] = dice.choice(["zorgful", "zorgish"])  # made-up insults
        rows.append((i, " ".join(words), i % 2, "xx" if i % 4 < 2 else "yy"))
    rows = [(i, t.translate(str.maketrans("aeiou", "éèàùò")) if lang == "yy" else t, y, lang) for i, t, y, lang in rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int, lang string")
    odd = spark.createDataFrame([(900, None, 0, None), (901, "", 0, None), (902, "12 !", 0, None)], docs.schema)
    model = toxicity.learn(docs.where("doc_id < 300"), "label")
    found = toxicity.score(docs.where("doc_id >= 300 and lang = 'xx'").union(odd), model).collect()
    assert all((r.score >= 0.3) == bool(r.label) for r in found)
    scores = quality_model.score(docs.union(odd), quality_model.learn(docs.where("doc_id < 300"), "label")).collect()
    assert all(0 <= r.score <= 1 for r in scores)
    known = languages.identify(docs.union(odd), languages.learn(docs.where("doc_id < 300"))).collect()
    assert all(r.lang_pred == (r.lang or "und") for r in known)


def test_main_text(spark):
    page = '<nav><a href="/">Home</a></nav><article><h1>T&eacute;st</h1><p>One  <b>two.<br>Three<p>Four, five.</p></article><div class="comments"><p>Nice!</p></div><footer>(c)</footer>'
    found = html_text.main_text(spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<script>x")], "page_id long, html string"))
    assert {r.page_id: r.text for r in found.collect()} == {1: "Tést\n\nOne two. Three\n\nFour, five.", 2: "", 3: "", 4: ""}
