"""The corpus operators applied to the tables of a folder, one job per function.

Every job takes ``(spark, data_dir)``, works on all rows and whole texts of the tables, and
returns one row per document unless its docstring says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.llm import (align, decontaminate, exact_dedup, language_model, near_dedup, packing, quality, repeats,
                             token_count, token_store, toxicity, warc)
from parcelframe.llm.corpus import remainder, tokenizer_file
from parcelframe.llm.tokens import VOCABULARY_FILE
from parcelframe.session import run_dir
from parcelframe.sources.tables import load


def stored_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tokenised documents as ORC and read position, length and digest back per document."""
    path = f"{run_dir(spark, 'tokens')}/orc"
    token_store.write_token_store(load(spark, data_dir, "documents"), path, tokenizer_file(VOCABULARY_FILE))
    return token_store.with_ids_crc32(token_store.read_token_store(spark, path))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layout of all documents in sequences of 1,024 tokens; one row per piece."""
    pieces = packing.pack_documents(load(spark, data_dir, "documents"), tokenizer_file(VOCABULARY_FILE))
    return packing.with_piece_crc32(pieces)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts; the largest id of a group stays."""
    return exact_dedup.duplicate_groups(load(spark, data_dir, "documents"), keep="largest")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles; the smallest id stays."""
    return near_dedup.near_duplicate_groups(spark, load(spark, data_dir, "documents"), words=3, percent=85)


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of a document and a benchmark item that share a passage; clean documents have no row."""
    return decontaminate.overlapping_items(spark, load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    docs = load(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity(spark, docs, load(spark, data_dir, "labels")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones that are not held out."""
    docs = load(spark, data_dir, "documents")
    return quality.score_quality(docs, quality.fit_quality(spark, docs, load(spark, data_dir, "labels")))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return token_count.count_tokens(load(spark, data_dir, "documents"), tokenizer_file(token_count.PIECES_FILE))


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once."""
    cut = repeats.remove_repeats(spark, load(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a bigram model of nine tenths of them."""
    held_out = remainder("doc_id", 10) == 0
    scores = language_model.score_texts(spark, load(spark, data_dir, "documents"), ~held_out)
    return scores.withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as a web archive and read back what each of its records holds; one row per page."""
    path = f"{run_dir(spark, 'warc')}/pages"
    warc.write_warc(warc.with_revisits(spark, load(spark, data_dir, "pages")), path)
    return warc.archived_pages(warc.read_warc(spark, path))


def tokenizer_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the tokens of two tokenizers end together in every document, and how usual these links are."""
    return align.link_report(spark, load(spark, data_dir, "documents"), tokenizer_file(VOCABULARY_FILE),
                             tokenizer_file(align.PIECES_FILE))
