"""The operators of this subpackage over the tables of a data folder, with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontaminate, html_text, languages, minhash, mixing, quality_model, quality_rules, samples, simhash, toxicity, url_rules, vector_codes
from tidemark.llm import repeated_passages as repeated_passages_in
from tidemark.llm.stores import store
from tidemark.sources.tables import read_table

#: Host, beginning of the path, and verdict.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
SOURCE_WEIGHTS = (5, 2, 1)
LABELLED = 3000
VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def vocabulary_file(folder: str | None = None) -> str:
    """The tokenizer vocabulary in ``folder``, or in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in a ten-word window of a benchmark item, and in which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_matches(docs, read_table(spark, data_dir, "benchmark"))
    items = F.sort_array(F.array_distinct(F.filter(F.transform("matches", lambda m: m["item"]), lambda i: i.isNotNull())))
    n_hit = decontaminate.hit_words()
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated")
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages the URL rules allow and block."""
    rules = ", ".join(f"('{host}', '{path}', '{verdict}')" for host, path, verdict in URL_RULES)
    return url_rules.judge_urls(read_table(spark, data_dir, "pages"), spark.sql(f"SELECT * FROM VALUES {rules} AS rules(host, path, verdict)"), ["page_id"])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, tokenizer fertility and the verdict of the quality rules for each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return quality_rules.judge_documents(docs, vocabulary_file(), drop=("text", "lang"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document gives to a mix of all sources by weight."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", mixing.word_count().alias("size"))
    return mixing.mix_sources(store(docs, "sizes"), SOURCE_WEIGHTS).select("doc_id", "size", "source_size", "target", "taken")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 85 % alike."""
    return minhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, least=0.85)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of each document lie in 50-byte strings that an earlier document has too, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return repeated_passages_in.cut_repeats(repeated_passages_in.find_repeats(docs), drop=("text",))


def _held_out(parts: int, part: int) -> F.Column:
    """Whether a document belongs to the part that models are tested on and never see."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)) == part


def _labelled(spark: SparkSession, data_dir: str, label: str, held_out: F.Column) -> DataFrame:
    """Texts to learn from.  At most about ``LABELLED`` ids of each label are sent to the texts, which aren't shuffled."""
    labels = samples.labelled_sample(read_table(spark, data_dir, "labels").where(~held_out).select("doc_id", label), label, LABELLED)
    return read_table(spark, data_dir, "documents").select("doc_id", "text").join(F.broadcast(labels), "doc_id")


def _scored(found: DataFrame, held_out: F.Column) -> DataFrame:
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, as learned from three quarters of the labels."""
    held_out = _held_out(4, 2)
    model = toxicity.learn(_labelled(spark, data_dir, "toxic", held_out), "toxic")
    return _scored(toxicity.score(read_table(spark, data_dir, "documents").select("doc_id", "text"), model), held_out)


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, as learned from four fifths of the labels."""
    held_out = _held_out(5, 0)
    model = quality_model.learn(_labelled(spark, data_dir, "quality", held_out), "quality")
    return _scored(quality_model.score(read_table(spark, data_dir, "documents").select("doc_id", "text"), model), held_out)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, as learned from four fifths of them."""
    held_out = F.coalesce(_held_out(5, 0), F.lit(False))
    docs = read_table(spark, data_dir, "documents")
    model = languages.learn(docs.where(~held_out).select("doc_id", "text", "lang"))
    return languages.identify(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of each web page as plain text."""
    return html_text.main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints over three-word shingles differ in at most three bits."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3)


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding as eight bytes, and how far that is from the original."""
    return vector_codes.compress(read_table(spark, data_dir, "embeddings"))
