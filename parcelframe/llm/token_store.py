"""Tokenised documents as ORC files in document order.

The ids are an integer array column, which ORC stores by run-length encoding; stripes can be read
in parallel, and row indexes and Bloom filters on ``doc_id`` let a lookup skip almost all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelframe.llm.corpus import doc_texts
from parcelframe.llm.tokens import encoder, text_bytes, text_slices

SCHEMA = "doc_id long, part int, part_start long, n_tokens long, ids array<int>"
_ARROW = pa.schema([("doc_id", pa.int64()), ("part", pa.int32()), ("part_start", pa.int64()),
                    ("n_tokens", pa.int64()), ("ids", pa.list_(pa.int32()))])


def write_token_store(docs: DataFrame, path: str, tokenizer_path: str, stripe_mb: int = 64) -> None:
    """Encode every whole text, append the end id, and write the ids in ascending ``doc_id`` order.

    File k holds smaller ids than file k + 1, and the rows of a file are sorted; rows with the same
    id stay together in any order, and rows without an id come first. ``part_start`` counts the ids
    before the document in its own file. A null or empty text is stored as the end id alone; other
    columns of ``docs`` are ignored. ``path`` must not exist.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, done = encoder(tokenizer_path), 0
        for batch in batches:
            for rows in text_slices(batch):
                ids, bounds = texts.ids(*text_bytes(rows["text"]))
                lists = pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(ids.view(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], rows["part"], pa.array(done + bounds[:-1]), pa.array(np.diff(bounds)), lists],
                    schema=_ARROW)
                done += int(bounds[-1])

    ordered = doc_texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (ordered.withColumn("part", F.spark_partition_id()).mapInArrow(encode, SCHEMA)
     .write.option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", "0.01")
     .option("orc.stripe.size", stripe_mb << 20).option("orc.row.index.stride", 10_000)
     .orc(path))


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents with ``start``, the number of ids of all documents before each one.

    Only one running total per file is summed up here; the id arrays are not read for it. A filter
    on ``doc_id`` reaches the files' statistics and Bloom filters.
    """
    stored = spark.read.schema(SCHEMA).orc(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (stored.groupBy("part").agg(F.sum("n_tokens").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    return (stored.join(F.broadcast(parts), "part")
            .select("doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids"))


def with_ids_crc32(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit integers."""
    import zlib

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["ids"]
            ends, values = lists.offsets.to_numpy(), lists.values.to_numpy().astype("<u4", copy=False)
            crc = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["start"], batch["n_tokens"],
                                              pa.array(crc, pa.int64())],
                                             names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return (tokens.select("doc_id", "start", "n_tokens", "ids")
            .mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long"))
