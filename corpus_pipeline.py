"""From raw documents to a training mix, in stages that each write their result before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontaminate, minhash, mixing, quality_rules, queries, repeated_passages
from tidemark.llm.names import put_back, set_apart
from tidemark.llm.stores import store
from tidemark.sources.tables import read_table

#: Shortest passage, in bytes, that is taken out where an earlier document has it too.
PASSAGE_BYTES = 100


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    docs, names = set_apart(docs)
    judged = quality_rules.judge_documents(docs, queries.vocabulary_file(), names["text"], names["lang"])
    return put_back(judged.where("kept"), names)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return minhash.drop_near_duplicates(docs)


def _with_new_texts(found: DataFrame, names: dict[str, str]) -> DataFrame:
    """The documents under their own names, with ``n_chars`` counted again."""
    return put_back(found.withColumn(names["n_chars"], F.length(names["text"]).cast("long")), names)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out passages that an earlier document has too, and documents with nothing else in them."""
    docs, names = set_apart(docs)
    text = names["text"]
    found = repeated_passages.cut_repeats(repeated_passages.find_repeats(docs, names["doc_id"], text, PASSAGE_BYTES), text, PASSAGE_BYTES)
    return _with_new_texts(found.where((F.col("n_removed") == 0) | (F.trim(text) != "")), names)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out what documents share with benchmark items, and documents that are mostly that."""
    docs, names = set_apart(docs)
    found = decontaminate.find_matches(docs, read_table(spark, data_dir, "benchmark"), names["text"])
    return _with_new_texts(decontaminate.remove_matches(found, names["text"]), names)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of the mix, each with ``copies``, how often it is used."""
    docs, names = set_apart(docs)
    sized = docs.withColumn("size", mixing.word_count(names["text"]))
    mixed = mixing.mix_sources(sized, queries.SOURCE_WEIGHTS, names["source"], order_by=[names["doc_id"]])
    return put_back(mixed.where("copies > 0"), names, ["size", "source_size", "target", "copies", "taken"])


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", cut_benchmark_passages),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
