"""Training-data jobs over whole tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

Tokenizer files are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonetide.llm import collocations, decontaminate, languages, licenses, minhash, ngram_join, quality, suffix_dedup, token_alignment, token_files, vector_search, warc, word_bpe
from tonetide.sources.tables import fresh_path, read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archive_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to web archives, read them back, and list their records."""
    folder = fresh_path(spark, "archives")
    warc.write_archives(read_table(spark, tables_dir, "pages"), folder)
    return warc.read_archives(spark, folder).drop("payload", "url")


def word_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document and digest both results."""
    path = tokenizer_file("word_bpe_49k.json")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return word_bpe.token_digests(word_bpe.decode_ids(word_bpe.encode_texts(docs, path), path))


def corpus_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token files and read each document's place, length and checksum from them."""
    folder = fresh_path(spark, "tokens")
    docs = read_table(spark, tables_dir, "documents")
    token_files.write_token_files(docs, tokenizer_file("byte_bpe_50k.json"), folder)
    return token_files.with_checksums(token_files.read_token_files(spark, folder))


def license_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    return licenses.license_report(read_table(spark, tables_dir, "documents"))


def fold(count: int, chosen: int) -> Column:
    """Whether a document belongs to a held-out fold, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % count == chosen, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out of the training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "lang", "text", fold(4, 2).alias("held_out"))
    return languages.predict_languages(docs.drop("lang"), languages.fit_languages(docs.where("NOT held_out")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out of the training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", fold(5, 0).alias("held_out"))
    labels = read_table(spark, tables_dir, "labels").where(~fold(5, 0))
    return quality.score_quality(docs, quality.fit_quality(docs, labels)).drop("text")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by a shingle similarity of 0.75 or more."""
    return ngram_join.link_similar(read_table(spark, tables_dir, "documents"))


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages found in documents, replaced words included."""
    return decontaminate.contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten highest inner products of every hundredth vector among all others."""
    return vector_search.top_k(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that stand earlier in the corpus."""
    return suffix_dedup.removal_report(read_table(spark, tables_dir, "documents"))


def frequent_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading phrases of every language of the corpus, with the counts behind their scores."""
    return collocations.find_collocations(read_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by a word-pair similarity of 0.8 or more, with the one to keep."""
    return minhash.link_near_duplicates(read_table(spark, tables_dir, "documents"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two tokenizers cut every document alike, and how usual its linked tokens are in the corpus."""
    docs = read_table(spark, tables_dir, "documents")
    return token_alignment.align_and_count(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
