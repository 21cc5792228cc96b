"""Alignment of two tokenizers: which tokens of one end where tokens of the other end."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.llm.corpus import broadcast_if_small, doc_texts, stored
from parcelframe.llm.tokens import PieceEncoder, TextEncoder, text_bytes, text_slices

PIECES_FILE = "piece_bpe_32k.model"
LANE_BYTES = 2048
BATCH_BYTES = 1 << 20
# Two encoders share a worker's memory, so each keeps fewer words.
MAX_WORDS, TABLE_BITS = 500_000, 19
ALIGNED = "doc_id long, a_ids array<int>, b_ids array<int>, a_cuts array<int>, b_cuts array<int>"
DIGESTS = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<long>, times array<int>"


class TokenBytes:
    """The bytes of each entry of a vocabulary."""

    def __init__(self, entries: list[bytes]):
        self.data = np.frombuffer(b"".join(entries), np.uint8)
        self.length = np.fromiter(map(len, entries), np.int64, len(entries))
        self.start = np.cumsum(self.length) - self.length

    def join(self, ids: np.ndarray) -> np.ndarray:
        length = self.length[ids]
        stops = np.cumsum(length)
        return self.data[np.arange(length.sum()) + np.repeat(self.start[ids] - stops + length, length)]


def byte_level_entries(encoder: TextEncoder) -> TokenBytes:
    """Byte-level vocabularies write a visible Latin-1 character for its own byte; the other bytes stand, in
    order, for the characters from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in set(visible)]
    byte = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(other)}
    entries = [b""] * encoder.tokenizer.get_vocab_size()
    for piece, i in encoder.tokenizer.get_vocab().items():
        entries[i] = bytes(byte[c] for c in piece)
    return TokenBytes(entries)


def piece_encoder(path: str) -> tuple[PieceEncoder, TokenBytes]:
    """A ``sentencepiece`` model, for texts that start with the space which it puts before every text itself."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    entries = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("\u2581", " ").encode() for i, p in enumerate(pieces)]
    opens = np.array([p.startswith("\u2581") for p in pieces])
    return (PieceEncoder(lambda texts: model.encode([t[1:] for t in texts], num_threads=1), opens, MAX_WORDS, TABLE_BITS, breaks=b" "),
            TokenBytes(entries))


def common_ends(a_ends: np.ndarray, b_ends: np.ndarray, lanes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks the tokens of two sequences that end at the same byte.

    One step moves the pointers of all lanes at once: in each lane, the token that ends first is passed, or
    both tokens if they end together. Lanes that have come to their end drop out. ``lanes`` holds the bytes
    at which the lanes start, and the end of the last one.
    """
    a_marks, b_marks = np.zeros(len(a_ends), bool), np.zeros(len(b_ends), bool)
    a, b = np.searchsorted(a_ends, lanes, "right"), np.searchsorted(b_ends, lanes, "right")
    a, a_stop, b, b_stop = a[:-1], a[1:], b[:-1], b[1:]
    while True:
        going = (a < a_stop) & (b < b_stop)
        if not going.all():
            a, a_stop, b, b_stop = a[going], a_stop[going], b[going], b_stop[going]
        if not len(a):
            return a_marks, b_marks
        a_end, b_end = a_ends[a], b_ends[b]
        both = a_end == b_end
        a_marks[a[both]] = True
        b_marks[b[both]] = True
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)


class Aligner:
    """Encodes texts with both tokenizers and cuts the tokens into groups, in batches."""

    def __init__(self, a_path: str, b_path: str):
        self.a = TextEncoder(a_path, MAX_WORDS, TABLE_BITS, control_as_text=True)
        self.a_bytes = byte_level_entries(self.a)
        self.b, self.b_bytes = piece_encoder(b_path)
        ids = [[str(i) for i in range(len(v.length))] for v in (self.a_bytes, self.b_bytes)]
        texts = [i + end for side, ends in zip(ids, (",|", ",;")) for i in side for end in ends]
        self.written = np.array([t.encode() for t in texts], dtype=object)

    def align(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """The rows of :func:`aligned_tokens` for rows with ``doc_id`` and ``text``, a space before each text."""
        data, bounds = text_bytes(batch["text"])
        sides, good = [], np.diff(bounds) > 1
        for encoder, entries in ((self.a, self.a_bytes), (self.b, self.b_bytes)):
            ids, at = encoder.ids(data, bounds, end_ids=False)
            size = np.concatenate([[0], np.cumsum(entries.length[ids])])[at]
            good &= np.diff(size) == np.diff(bounds)
            sides.append((ids, at, entries))
        for ids, at, entries in sides:  # texts of equal length may still differ
            length = np.where(good, np.diff(bounds), 0)
            text = data[np.repeat(good, np.diff(bounds))]
            wrong = np.flatnonzero(entries.join(ids[np.repeat(good, np.diff(at))]) != text)
            good[np.searchsorted(np.cumsum(length), wrong, "right")] = False
        (a, a_at), (b, b_at) = [(ids[np.repeat(good, np.diff(at))], np.concatenate([[0], np.cumsum(np.diff(at) * good)]))
                                for ids, at, _ in sides]
        ends = np.cumsum(np.diff(bounds) * good)
        lanes = np.union1d(np.concatenate([[0], ends]), np.arange(0, ends[-1], LANE_BYTES))
        a_marks, b_marks = common_ends(np.cumsum(self.a_bytes.length[a]), np.cumsum(self.b_bytes.length[b]), lanes)
        a_cuts, b_cuts = np.flatnonzero(a_marks) + 1, np.flatnonzero(b_marks) + 1
        cut_at = np.searchsorted(a_cuts, a_at, "right")
        groups = np.diff(cut_at)
        lists = [(a, a_at), (b, b_at), (a_cuts - np.repeat(a_at[:-1], groups), cut_at),
                 (b_cuts - np.repeat(b_at[:-1], groups), cut_at)]
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"], *[pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(v.astype(np.int32))) for v, at in lists]],
            names=["doc_id", "a_ids", "b_ids", "a_cuts", "b_cuts"])

    def digest(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        """Sizes, a digest of the groups, and the linked id pairs with their numbers, for rows of :meth:`align`."""
        (a, a_at), (b, b_at), (a_cuts, at), (b_cuts, _) = [
            (rows[c].values.to_numpy().astype(np.int64), rows[c].offsets.to_numpy().astype(np.int64)) for c in rows.schema.names[1:]]
        row = np.repeat(np.arange(rows.num_rows), np.diff(at))
        a_last, b_last = a_cuts + a_at[row] - 1, b_cuts + b_at[row] - 1
        # Written out, each group's a tokens come before its b tokens.
        order = np.empty(len(a) + len(b), np.int64)
        for ids, last, other, shift, base in ((a, a_last, b_last, 1, 0), (b, b_last, a_last, 0, 2 * len(self.a_bytes.length))):
            marks = np.zeros(len(ids), np.int64)
            marks[last] = 1
            group = np.cumsum(marks) - marks
            passed = np.concatenate([[0], other + 1])
            order[np.arange(len(ids)) + passed[group + 1 - shift]] = base + 2 * ids + marks
        parts = self.written[order].tolist()
        ends = (a_at + b_at).tolist()
        sha = [hashlib.sha256(b"".join(parts[x:y])[:-1]).hexdigest() if y > x else "" for x, y in zip(ends[:-1], ends[1:])]
        pair = a[a_last] << 32 | b[b_last]
        by = np.lexsort((pair, row))
        new = np.flatnonzero(np.concatenate([[True], (np.diff(pair[by]) != 0) | (np.diff(row[by]) != 0)])[:len(pair)])
        pair_at = pa.array(np.searchsorted(row[by][new], np.arange(rows.num_rows + 1)), pa.int32())
        times = np.diff(np.append(new, len(pair))).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [rows["doc_id"], pa.array(np.diff(a_at)), pa.array(np.diff(b_at)), pa.array(np.diff(at)), pa.array(sha),
             pa.ListArray.from_arrays(pair_at, pa.array(pair[by][new])), pa.ListArray.from_arrays(pair_at, pa.array(times))],
            names=["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "pairs", "times"])


_aligners: dict[tuple[str, str], Aligner] = {}


def _mapped(docs: DataFrame, a_path: str, b_path: str, digest: bool) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _aligners.get((a_path, b_path)) or _aligners.setdefault((a_path, b_path), Aligner(a_path, b_path))
        for batch in batches:
            for part in text_slices(batch, BATCH_BYTES):
                rows = both.align(part)
                yield both.digest(rows) if digest else rows

    spaced = doc_texts(docs).withColumn("text", F.concat(F.lit(" "), "text"))
    return spaced.mapInArrow(run, DIGESTS if digest else ALIGNED)


def aligned_tokens(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """The tokens of every whole text by a byte-level tokenizer (a) and a ``sentencepiece`` model (b).

    Both see the text with a space before it. Where an a token and a b token end at the same byte, the two are
    linked and a group of tokens ends: ``a_cuts`` and ``b_cuts`` hold the number of tokens up to each such
    place. Null and empty texts have no tokens, nor do texts which the tokens of either side don't spell
    exactly. Rows with equal ids stay separate rows; other columns are ignored.
    """
    return _mapped(docs, a_path, b_path, digest=False)


def link_report(spark: SparkSession, docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """How well the links of each text agree with those of the whole corpus.

    A pair of ids counts as often as it is linked in all texts. ``count_sum`` adds up the counts of a text's
    links. ``n_best`` is the number of links whose pair has the highest count of all pairs with the same b id,
    ties included. ``groups_sha256`` digests the groups written as ``a1,a2|b1;a3|b2,b3``.
    """
    texts = stored(spark, _mapped(docs, a_path, b_path, digest=True).withColumn("row", F.monotonically_increasing_id()), "links")
    links = texts.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.*")
    counts = stored(spark, links.groupBy("pairs").agg(F.sum("times").alias("n")), "counts")
    b_id = F.col("pairs").bitwiseAND(0xFFFFFFFF).alias("b")
    highest = counts.groupBy(b_id).agg(F.max("n").alias("most"))
    counts = stored(spark, counts.withColumn("b", b_id).join(highest, "b").select("pairs", "n", (F.col("n") == F.col("most")).alias("best")), "pairs")
    sums = (links.join(broadcast_if_small(counts, rows=4_000_000), "pairs").groupBy("row")
            .agg(F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"),
                 F.sum(F.col("n") * F.col("times")).alias("count_sum")))
    none = F.lit(0).cast("long")
    return texts.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", *[F.coalesce(c, none).alias(c) for c in ("n_links", "n_best", "count_sum")],
        "groups_sha256")
