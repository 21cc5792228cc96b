"""Packing of documents into training sequences of a fixed length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelframe.llm.corpus import doc_texts, text_groups
from parcelframe.llm.tokens import encoder, text_bytes, text_slices

PIECES = "doc_id long, start long, length int, doc_tokens long, ids binary"
GROUP_BYTES = 4 << 20


class CapacityTree:
    """First bin with enough room, by a tournament over the bins' free capacities.

    Each inner node holds the larger capacity of its two children, so the leftmost bin that takes
    an item is found from the root in one walk.
    """

    def __init__(self, bins: int, capacity: int):
        self.leaves = 1 << max(bins - 1, 0).bit_length()
        self.free = [capacity] * (2 * self.leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Put an item into the first bin that takes it: (bin, what the bin held before)."""
        free, node = self.free, 1
        while node < self.leaves:
            node *= 2
            if free[node] < size:
                node += 1
        left = free[node]
        free[node] = left - size
        leaf = node - self.leaves
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
        return leaf, left


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of every item; longer items are placed first."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    tree = CapacityTree(len(lengths), capacity)
    for i in np.argsort(-lengths, kind="stable").tolist():
        bins[i], left = tree.place(int(lengths[i]))
        offsets[i] = capacity - left
    return bins, offsets


def cut_documents(docs: DataFrame, tokenizer_path: str, capacity: int) -> DataFrame:
    """Encode whole texts and cut each document into full sequences and one rest.

    ``ids`` holds a piece's ids as little-endian unsigned 32-bit integers.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = encoder(tokenizer_path)
        for batch in batches:
            for rows in text_slices(batch):
                ids, bounds = texts.ids(*text_bytes(rows["text"]))
                tokens = np.diff(bounds)
                pieces = -(-tokens // capacity)
                doc = np.repeat(np.arange(rows.num_rows), pieces)
                start = capacity * (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
                cuts = np.append(bounds[doc] + start, bounds[-1])
                data = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer((4 * cuts).astype(np.int32)),
                                                                     pa.py_buffer(ids.astype("<u4", copy=False))])
                yield pa.RecordBatch.from_arrays(
                    [rows["pack_group"].take(pa.array(doc)), rows["doc_id"].take(pa.array(doc)), pa.array(start),
                     pa.array(np.diff(cuts), pa.int32()), pa.array(tokens[doc]), data],
                    names=["pack_group", "doc_id", "start", "length", "doc_tokens", "ids"])

    return docs.mapInArrow(cut, f"pack_group int, {PIECES}")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 1024,
                   group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Lay all documents out in sequences of at most ``capacity`` tokens.

    Documents are dealt at random into groups of about ``group_bytes`` of text. Within a group the
    pieces are packed first-fit decreasing, so a group's last sequences alone stay partly empty.
    Returns one row per piece: its document and position there, its token ids, its sequence and
    its offset in the sequence. Every document ends with the end id; a null or empty text is that id
    alone. Rows with equal ids are packed as separate documents; other columns are ignored.
    """
    texts = doc_texts(docs)
    group, _ = text_groups(texts, group_bytes)

    def pack(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["doc_id", "start"], ignore_index=True)
        bins, offsets = first_fit_decreasing(pieces["length"].to_numpy(), capacity)
        pieces["sequence_id"] = (pieces["pack_group"].to_numpy().astype(np.int64) << 32) + bins
        pieces["offset"] = offsets
        return pieces.drop(columns="pack_group")

    return (cut_documents(texts.withColumn("pack_group", group), tokenizer_path, capacity)
            .groupBy("pack_group").applyInPandas(pack, f"{PIECES}, sequence_id long, offset long"))


def with_piece_crc32(pieces: DataFrame) -> DataFrame:
    """The layout alone, with ``ids_crc32`` in place of the ids."""
    return pieces.select("doc_id", "start", F.col("length").cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
