"""Removal of exact duplicates, by DataFrame functions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelframe.llm.corpus import doc_texts


def content_hash(text: Column) -> Column:
    """128 bits of a text's content."""
    return F.unhex(F.md5(text.cast("binary")))


def duplicate_groups(docs: DataFrame, keep: str = "smallest", hashed=content_hash) -> DataFrame:
    """Find the group of equal texts of every row and the row of the group that stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row for each row of ``docs``.
    ``keep`` names the id that stays: the ``smallest`` or the ``largest``. A null text equals an
    empty one. Rows that repeat an id and a text are members of one group and share ``kept``.

    Texts are grouped by their hash and their bytes, so two texts with one hash stay apart. Equal
    texts are counted before the shuffle, which leaves at most one row per text and partition
    however large a group is. Rows then look their group up by hash; the SHA-256 tells texts with
    the same hash apart. A row without a partner needs no lookup result, so only groups of two or
    more are joined.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    chosen = F.min if keep == "smallest" else F.max
    texts = doc_texts(docs)
    groups = (texts.groupBy(hashed(F.col("text")).alias("content"), "text")
              .agg(chosen("doc_id").alias("group_keep"), F.count(F.lit(1)).alias("members"))
              .where("members > 1")
              .select("content", F.sha2("text", 256).alias("text_sha256"), "group_keep", "members"))
    rows = texts.select("doc_id", hashed(F.col("text")).alias("content"), F.sha2("text", 256).alias("text_sha256"))
    keep_id = F.coalesce("group_keep", "doc_id")
    return (rows.join(groups, ["content", "text_sha256"], "left")
            .select("doc_id", keep_id.alias("keep_id"), F.coalesce("members", F.lit(1)).cast("long").alias("group_size"),
                    F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256"))


def drop_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """``docs`` without the rows whose text equals that of the row that stays; all columns are kept."""
    dropped = duplicate_groups(docs, keep).where("not kept").select(F.col("doc_id").alias("dropped_id"))
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")
