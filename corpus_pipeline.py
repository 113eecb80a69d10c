"""From raw documents to training tokens, stage by stage.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is what the stage before
kept and ``sf_dir`` the folder of all tables, and returns a DataFrame. All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonetide.llm import decontaminate, ngram_join, quality, suffix_dedup, word_bpe
from tonetide.llm.components import stage
from tonetide.llm.queries import tokenizer_file
from tonetide.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality ranking, fitted to the labelled ones, rejects."""
    return quality.good_documents(docs, quality.fit_quality(docs, read_table(spark, sf_dir, "labels")))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones."""
    others = ngram_join.link_similar(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(stage(others, "similar"), "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that stand earlier in the corpus out of the texts."""
    return suffix_dedup.without_repeats(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    leaks = decontaminate.contaminated(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(stage(leaks, "leaks"), "doc_id", "left_anti").select(*docs.columns)


def tokenize_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    path = tokenizer_file("word_bpe_49k.json")
    return word_bpe.decode_ids(word_bpe.encode_texts(docs, path), path)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("suffix-array dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding and decoding", tokenize_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result but the last is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply in STAGES[:-1]:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
