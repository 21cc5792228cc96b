"""Small helpers that the corpus operators share."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.session import run_dir

BROADCAST_ROWS = 500_000


def doc_texts(docs: DataFrame) -> DataFrame:
    """The id and the whole text of every row; a null text counts as an empty one."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new table in the shared folder and read back.

    Later steps read the files instead of recomputing, also after the loss of an executor.
    """
    path = f"{run_dir(spark, name)}/table"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a table of narrow rows for broadcast only when it has at most ``rows`` rows.

    The table should be stored, as it is counted first. Beyond the bound, Spark joins by shuffle.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def text_groups(docs: DataFrame, group_bytes: int) -> tuple[Column, int]:
    """Random groups of documents with about ``group_bytes`` of text each: (group id, groups)."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, -(-int(size) // group_bytes))
    return F.pmod(F.xxhash64("doc_id", F.lit("group")), F.lit(groups)).cast("int"), groups


def remainder(doc_id: str | Column, parts: int) -> Column:
    """The stable split of documents: CRC-32 of the id as text, modulo ``parts``."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.pmod(F.crc32(column.cast("string").cast("binary")), F.lit(parts))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
