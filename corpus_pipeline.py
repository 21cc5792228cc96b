"""From raw documents to training sequences.

Toxic documents go, then exact and near duplicates, then documents that hold benchmark passages; the
rest is packed into sequences. Each stage reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelframe.llm.corpus import tokenizer_file
from parcelframe.llm.decontaminate import drop_contaminated
from parcelframe.llm.exact_dedup import drop_duplicates
from parcelframe.llm.near_dedup import drop_near_duplicates
from parcelframe.llm.packing import pack_documents
from parcelframe.llm.tokens import VOCABULARY_FILE
from parcelframe.llm.toxicity import drop_toxic
from parcelframe.session import run_dir
from parcelframe.sources.tables import load

# Shorter benchmark items are common phrases, which clean documents hold too.
SHORTEST_ITEM = 8


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_toxic(spark, docs, load(spark, data_dir, "labels"))


def remove_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_near_duplicates(spark, docs)


def remove_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents go that share a passage with a benchmark item of :data:`SHORTEST_ITEM` words or more."""
    return drop_contaminated(spark, docs, load(spark, data_dir, "benchmark"), min_words=SHORTEST_ITEM)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return pack_documents(docs, tokenizer_file(VOCABULARY_FILE))


STAGES = [
    ("remove toxic documents", remove_toxic),
    ("remove exact duplicates", remove_copies),
    ("remove near duplicates", remove_near_copies),
    ("remove benchmark passages", remove_benchmark_texts),
    ("pack into sequences", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``: one row per packed piece with its token ids."""
    docs = load(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{run_dir(spark, f'stage-{number}')}/documents"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
