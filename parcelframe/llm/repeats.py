"""Removal of text that occurs more than once in a corpus, whole documents or parts of them.

A rolling hash cuts every document into overlapping phrases at places that depend on the text alone,
so equal text is cut in the same way wherever it stands. The dictionary of distinct phrases is much
smaller than a repetitive corpus. A phrase that occurs twice repeats as a whole; only phrases that
begin alike and differ elsewhere are compared byte by byte, once per distinct phrase.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.llm.corpus import broadcast_if_small, doc_texts, stored
from parcelframe.llm.hashing import prefix_hash, range_hash

GRAM_SHARE = 0.36  # of the length of a repeat, which the trigger of a phrase covers
TASK_PHRASES = 20_000
MANY_FORMS = 2_000  # phrases with one trigger, beyond which they are not compared in one task
_PLACE = np.uint64((1 << 31) - 1)


def phrases_of(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut a text into phrases: (trigger, hash, first start, last start) of each.

    Every string of ``length`` bytes has one trigger: of its substrings of a fixed smaller length, the
    one with the smallest hash, and of equal ones the last. A phrase is a run of strings with their
    trigger at the same place; it covers the text from the first of them to the end of the last.
    Equal strings have equal triggers.
    """
    if len(data) < length:
        empty = np.empty(0, np.uint64)
        return empty, empty, empty.astype(np.int64), empty.astype(np.int64)
    prefix = prefix_hash(data)
    gram = max(1, int(length * GRAM_SHARE))
    at = np.arange(len(data) - gram + 1)
    hashes = range_hash(prefix, at, at + gram)
    # The place fills the lower half, so one minimum finds hash and place.
    lowest, span, wanted = (hashes & ~_PLACE) | (_PLACE - at.astype(np.uint64)), 1, length - gram + 1
    while span < wanted:
        step = min(span, wanted - span)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        span += step
    first = np.flatnonzero(np.concatenate([[True], lowest[1:] != lowest[:-1]]))
    last = np.concatenate([first[1:] - 1, [len(lowest) - 1]])
    return hashes[(_PLACE - (lowest[first] & _PLACE)).astype(np.int64)], range_hash(prefix, first, last + length), first, last


def repeated_windows(contents: list[bytes], counts: np.ndarray, length: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Runs of starts (first, last) of those strings of each phrase that occur more than once.

    The strings of all phrases are put in order; neighbours that are equal belong together.
    """
    hashes = []
    for content in contents:
        start = np.arange(len(content) - length + 1)
        hashes.append(range_hash(prefix_hash(np.frombuffer(content, np.uint8)), start, start + length))
    sizes = [len(h) for h in hashes]
    _, which = np.unique(np.concatenate(hashes), return_inverse=True)
    total = np.bincount(which, weights=np.repeat(counts, sizes))
    again = (total[which] > 1).astype(np.int8)
    runs = []
    for end, size in zip(np.cumsum(sizes).tolist(), sizes):
        edge = np.diff(np.concatenate([[0], again[end - size:end], [0]]))
        runs.append((np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1))
    return runs


def windows_of_common_triggers(spark: SparkSession, texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """:func:`repeated_windows` for triggers with any number of phrases: ``trigger, phrase, from, to``.

    The strings are counted by their hashes, which adds up before the shuffle, so no task gathers the
    phrases of a trigger.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows = batch.slice(at, 200)
                out = []
                for text, phrases in zip(rows["text"].to_pylist(), rows["phrases"].to_pylist()):
                    prefix = prefix_hash(np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8))
                    for p in phrases:
                        start = np.arange(p["first"], p["last"] + 1)
                        out.append((p["trigger"], p["phrase"], p["n"], range_hash(prefix, start, start + length).view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())))],
                                                 names=["trigger", "phrase", "n", "hashes"])

    hashed = stored(spark, texts.join(broadcast_if_small(wanted), "doc_id")
                    .mapInArrow(read, "trigger long, phrase long, n long, hashes array<long>"), "window-hashes")
    again = stored(spark, hashed.select("trigger", "n", F.explode("hashes").alias("hash")).groupBy("trigger", "hash")
                   .agg(F.sum("n").alias("n")).where("n > 1").select("trigger", "hash"), "repeated-windows")
    places = (hashed.select("trigger", "phrase", F.posexplode("hashes").alias("at", "hash"))
              .join(broadcast_if_small(again), ["trigger", "hash"])
              .groupBy("trigger", "phrase").agg(F.sort_array(F.collect_list("at")).alias("at")))
    edge = lambda step: F.filter("at", lambda at, i: F.coalesce(F.get("at", i + step) != at + step, F.lit(True)))
    return places.select("trigger", "phrase", edge(-1).alias("from"), edge(1).alias("to"))


def repeated_spans(spark: SparkSession, docs: DataFrame, length: int) -> DataFrame:
    """Places of repeated strings: per document the ``first`` and ``last`` starts of their runs."""
    texts = doc_texts(docs)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                found = [phrases_of(np.frombuffer(t.encode("utf-8", "surrogatepass"), np.uint8), length) for t in rows["text"].to_pylist()]
                key, phrase, first, last = (np.concatenate(c) for c in zip(*found))
                ids = np.repeat(rows["doc_id"].to_numpy(zero_copy_only=False), [len(f[0]) for f in found])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(key.view(np.int64)), pa.array(phrase.view(np.int64)),
                     pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))],
                    names=["doc_id", "trigger", "phrase", "first", "last"])

    parsed = stored(spark, texts.mapInArrow(parse, "doc_id long, trigger long, phrase long, first int, last int"), "phrases")
    shared = parsed.groupBy("trigger").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("trigger")
    again = stored(spark, parsed.join(shared, "trigger"), "shared-phrases")

    dictionary = stored(spark, again.groupBy("trigger", "phrase").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "first", "last")).alias("place")), "dictionary")
    unlike = dictionary.groupBy("trigger").agg(F.count(F.lit(1)).alias("forms")).where("forms > 1")
    compared = stored(spark, dictionary.join(unlike, "trigger").select("place.*", "trigger", "phrase", "n", "forms"), "compared-phrases")
    few, many = compared.where(F.col("forms") <= MANY_FORMS), compared.where(F.col("forms") > MANY_FORMS)
    tasks = max(1, few.count() // TASK_PHRASES)

    def by_document(phrases: DataFrame) -> DataFrame:
        return stored(spark, phrases.groupBy("doc_id").agg(
            F.collect_list(F.struct("first", "last", "trigger", "phrase", "n")).alias("phrases")), "wanted-phrases")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows = batch.slice(at, 200)
                out = []
                for text, phrases in zip(rows["text"].to_pylist(), rows["phrases"].to_pylist()):
                    data = text.encode("utf-8", "surrogatepass")
                    out += [(p["trigger"], p["phrase"], p["n"], data[p["first"]:p["last"] + length]) for p in phrases]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                                                 names=["trigger", "phrase", "n", "content"])

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        runs = repeated_windows(rows["content"].tolist(), rows["n"].to_numpy(), length)
        return pd.DataFrame({"trigger": rows["trigger"], "phrase": rows["phrase"], "from": [a for a, _ in runs], "to": [b for _, b in runs]})

    runs = (texts.join(broadcast_if_small(by_document(few)), "doc_id").mapInArrow(read, "trigger long, phrase long, n long, content binary")
            .groupBy(F.pmod(F.xxhash64("trigger"), F.lit(tasks))).applyInPandas(compare, "trigger long, phrase long, from array<int>, to array<int>"))
    if not many.isEmpty():
        runs = runs.union(windows_of_common_triggers(spark, texts, by_document(many), length))
    parts = runs.select("trigger", "phrase", F.arrays_zip("from", "to").alias("runs"))
    whole = dictionary.join(unlike, "trigger", "left_anti").select(
        "trigger", "phrase", F.array(F.struct(F.lit(0).alias("from"), F.lit(-1).alias("to"))).alias("runs"))
    found = stored(spark, parts.where(F.size("runs") > 0).union(whole), "repeated-phrases")
    last = F.when(F.col("run.to") < 0, F.col("last")).otherwise(F.col("first") + F.col("run.to"))
    return (again.join(found, ["trigger", "phrase"]).select("doc_id", "first", "last", F.explode("runs").alias("run"))
            .select("doc_id", (F.col("first") + F.col("run.from")).alias("first"), last.alias("last")))


def remove_repeats(spark: SparkSession, docs: DataFrame, length: int = 200) -> DataFrame:
    """Cut out every byte that a string of ``length`` bytes covers which starts anywhere else too.

    Texts are UTF-8 bytes, a null one has none, and no string spans two documents. Overlapping strings
    of one document count. Returns ``doc_id, n_bytes, n_removed, n_spans, kept``, one row per row of
    ``docs``: the size, the number of removed bytes and of removed runs, and the bytes that remain.
    Ids must be distinct; other columns are ignored.
    """
    spans = stored(spark, repeated_spans(spark, docs, length).groupBy("doc_id")
                   .agg(F.collect_list("first").alias("first"), F.collect_list("last").alias("last")), "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                out = []
                for text, first, last in zip(*(rows[c].to_pylist() for c in ("text", "first", "last"))):
                    data = text.encode("utf-8", "surrogatepass")
                    if not first:
                        out.append((len(data), 0, 0, data))
                        continue
                    depth = np.bincount(first, minlength=len(data) + 1)
                    depth -= np.bincount(np.array(last) + length, minlength=len(data) + 1)
                    gone = np.cumsum(depth)[:-1] > 0
                    starts = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                    out.append((len(data), int(gone.sum()), starts, np.frombuffer(data, np.uint8)[~gone].tobytes()))
                longs = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([rows["doc_id"], *(pa.array(c, t) for c, t in zip(zip(*out), longs))],
                                                 names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (doc_texts(docs).join(broadcast_if_small(spans), "doc_id", "left")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
