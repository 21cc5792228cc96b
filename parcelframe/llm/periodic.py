"""Periodic runs of words: stretches that repeat the same words over and over, as stuck generators write.

The words of a text are compressed by a grammar whose rules stand for pairs of symbols (Re-Pair). A run
that lies inside a rule's text but in neither half of it must cross the boundary between the halves, so
it is enough to look for runs at each rule's boundary once, and to copy them to all places of the rule.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelframe.llm.corpus import doc_texts
from parcelframe.llm.hashing import mix
from parcelframe.llm.tokens import text_slices

MIN_LENGTH = 12
SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed binary"


class EqualRanges:
    """Tells how far two places of a sequence go on with equal values.

    ``ranks[k]`` numbers the distinct windows of ``2**k`` values, so two windows are compared by one
    look, without the risk that different ones have the same hash.
    """

    def __init__(self, values: np.ndarray, longest: int):
        self.ranks = [values.astype(np.int32)]
        width = 1
        while 2 * width <= longest:
            last = self.ranks[-1].astype(np.int64)
            pairs = last[:-width] * (int(last.max()) + 1) + last[width:]
            self.ranks.append(np.unique(pairs, return_inverse=True)[1].astype(np.int32))
            width *= 2

    def match(self, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
        """How many values are equal from ``a`` and ``b`` on, to the right (step 1) or left (step -1)."""
        a, b, length = a.copy(), b.copy(), np.zeros(len(a), np.int64)
        for k in range(len(self.ranks) - 1, -1, -1):
            rank, width = self.ranks[k], 1 << k
            back = 0 if step == 1 else width - 1
            low, high = np.minimum(a, b) - back, np.maximum(a, b) - back
            inside = (low >= 0) & (high < len(rank))
            same = inside & (rank[np.where(inside, low, 0)] == rank[np.where(inside, high, 0)])
            gain = np.where(same, width, 0)
            a += step * gain
            b += step * gain
            length += gain
        return length


def runs_at_boundaries(equal: EqualRanges, start: np.ndarray, middle: np.ndarray, end: np.ndarray,
                       min_length: int) -> tuple[np.ndarray, ...]:
    """Runs inside each ``[start, end)`` that cross its ``middle``: (interval, run start, run end, period).

    A run of period q has q values on one side of the boundary at least. So for every q, it is enough to
    compare the values around the boundary with those q places to the right, and with those q places to
    the left.
    """
    sides = []
    for reach, sign in ((end - middle, 0), (middle - start, 1)):
        which = np.repeat(np.arange(len(start)), reach)
        period = np.arange(len(which)) - np.repeat(np.cumsum(reach) - reach, reach) + 1
        sides.append((which, period, middle[which] - sign * period))
    which, period, at = (np.concatenate(x) for x in zip(*sides))
    # A run of 12 words has 6 equal pairs in a row at least, so 3 of them lie on one side of ``at``.
    pairs = equal.ranks[1] if len(equal.ranks) > 1 and min_length >= 12 else None
    if pairs is not None:
        top = len(pairs) - 1
        likely = ((pairs[np.minimum(at, top)] == pairs[np.minimum(at + period, top)])
                  | (pairs[np.maximum(at - 2, 0)] == pairs[np.clip(at + period - 2, 0, top)]))
        which, period, at = which[likely], period[likely], at[likely]
    right = np.minimum(equal.match(at, at + period, 1), end[which] - at - period)
    left = np.minimum(equal.match(at - 1, at + period - 1, -1), at - start[which])
    good = (right + left >= period) & (right + left + period >= min_length)
    which, period = which[good], period[good]
    first, last = (at - left)[good], (at + right)[good] + period
    order = np.lexsort((period, last, first, which))
    which, first, last, period = which[order], first[order], last[order], period[order]
    new = np.ones(len(which), bool)  # of several periods of the same words, the smallest counts
    new[1:] = (which[1:] != which[:-1]) | (first[1:] != first[:-1]) | (last[1:] != last[:-1])
    return which[new], first[new], last[new], period[new]


def pairs_to_merge(symbols: np.ndarray, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Choose pairs of neighbours that don't overlap: (index of the left one, number of the pair's rule).

    ``joined`` tells which symbols may be merged with their right neighbour. More frequent pairs go first;
    among equally frequent ones a random order decides, which is the same wherever a pair occurs. In each
    neighbourhood the first pair in this order is taken, so a few rounds replace what repeats.
    """
    left = np.flatnonzero(joined)
    codes = symbols[left] * (int(symbols.max()) + 1) + symbols[left + 1]
    _, rule, counts = np.unique(codes, return_inverse=True, return_counts=True)
    shuffled = np.argsort(np.argsort(mix(np.arange(len(counts), dtype=np.uint64))))
    rank = np.full(len(symbols) + 1, -1, np.int64)
    rank[left] = (np.log2(counts).astype(np.int64) * len(counts) + shuffled)[rule]
    # Neighbours of equal rank are the same pair overlapping itself, as in a row of equal words.
    block = np.flatnonzero(np.concatenate([[True], rank[1:] != rank[:-1]]))
    value = np.concatenate([[-1], rank[block], [-1]])
    best = (value[1:-1] > value[:-2]) & (value[1:-1] > value[2:])
    length = np.diff(np.append(block, len(rank)))
    even = (np.arange(len(rank)) - np.repeat(block, length)) % 2 == 0
    chosen = np.repeat(best, length) & even
    return np.flatnonzero(chosen), rule[chosen[left]]


def find_runs(values: np.ndarray, bounds: np.ndarray, min_length: int = MIN_LENGTH) -> tuple[np.ndarray, ...]:
    """All maximal runs of each sequence ``values[bounds[i]:bounds[i + 1]]``: (start, end, smallest period).

    A run is at least two periods and ``min_length`` values long. Sorted by start, then period.
    """
    lengths = np.diff(bounds)
    # A value of its own after each sequence keeps comparisons from going beyond it.
    owner = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(values)) + owner
    spaced = np.arange(len(values) + len(lengths)) + (int(values.max(initial=0)) + 1)
    spaced[place] = values
    equal = EqualRanges(np.unique(spaced, return_inverse=True)[1], int(lengths.max(initial=0)))
    symbols, start, end, found = values.astype(np.int64), place, place + 1, []
    while True:
        joined = np.append(owner[1:] == owner[:-1], False)
        if not joined.any():
            break
        at, rule = pairs_to_merge(symbols, joined)
        order = np.argsort(rule, kind="stable")
        rules, first, uses = np.unique(rule[order], return_index=True, return_counts=True)
        one = at[order[first]]
        long = end[one + 1] - start[one] >= min_length
        one, first, uses = one[long], first[long], uses[long]
        which, a, b, period = runs_at_boundaries(equal, start[one], start[one + 1], end[one + 1], min_length)
        copies = uses[which]
        nth = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        shift = start[at[order[np.repeat(first[which], copies) + nth]]] - np.repeat(start[one[which]], copies)
        found.append(np.stack([np.repeat(a, copies) + shift, np.repeat(b, copies) + shift, np.repeat(period, copies)]))
        symbols[at] = int(symbols.max()) + 1 + rule
        end[at] = end[at + 1]
        kept = np.ones(len(symbols), bool)
        kept[at + 1] = False
        symbols, start, end, owner = symbols[kept], start[kept], end[kept], owner[kept]
        symbols = np.unique(symbols, return_inverse=True)[1]
    if not found:
        return (np.zeros(0, np.int64),) * 3
    a, b, period = np.concatenate(found, axis=1)
    order = np.lexsort((-b, a, period))  # a run that goes on beyond a rule's text was found whole elsewhere
    a, b, period = a[order], b[order], period[order]
    reach = b + period * (len(spaced) + 1)
    before = np.concatenate([[-1], np.maximum.accumulate(reach)[:-1]]) if len(reach) else reach
    a, b, period = (x[reach > before] for x in (a, b, period))
    order = np.lexsort((period, a))
    a, b, period = a[order], b[order], period[order]
    gaps = np.searchsorted(bounds[1:] + np.arange(len(lengths)), a, "right")
    return a - gaps, b - gaps, period


def repeating_parts(values: np.ndarray, bounds: np.ndarray, width: int = MIN_LENGTH // 2) -> np.ndarray:
    """Marks values in windows of ``width`` that occur again in the same sequence.

    Every run of twice that length consists of such windows. Windows are told apart by hash, so a few
    others may be marked too.
    """
    starts = len(values) - width + 1
    if starts <= 0:
        return np.zeros(len(values), bool)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    hashes = mix(owner[:starts].astype(np.uint64))
    coded = mix(values.astype(np.uint64) + np.uint64(1))
    for k in range(width):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + coded[k:k + starts]
    whole = np.flatnonzero(owner[:starts] == owner[width - 1:])
    hashes = hashes[whole]
    ordered = np.sort(hashes)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    marks = np.zeros(len(values) + 1, np.int64)
    if len(again):
        hit = whole[again[np.minimum(np.searchsorted(again, hashes), len(again) - 1)] == hashes]
        np.add.at(marks, hit, 1)
        np.add.at(marks, hit + width, -1)
    return np.cumsum(marks)[:-1] > 0


def text_runs(texts: list[list[bytes]]) -> tuple[np.ndarray, ...]:
    """Runs of the words of several texts: (text, first word, end, period), by text, start and period."""
    bounds = np.cumsum([0] + [len(words) for words in texts])
    number = defaultdict(count().__next__)
    values = np.fromiter((number[word] for words in texts for word in words), np.int64, bounds[-1])
    inside = np.flatnonzero(repeating_parts(values, bounds))
    owner = np.searchsorted(bounds, inside, "right") - 1
    new = np.ones(len(inside), bool)
    new[1:] = (np.diff(inside) > 1) | (np.diff(owner) > 0)
    parts = np.append(np.flatnonzero(new), len(inside))
    start, end, period = find_runs(values[inside], parts)
    text = owner[start]
    return text, inside[start] - bounds[text], inside[end - 1] + 1 - bounds[text], period


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every text, and the text with each run cut down to its first period.

    Words are what white space (space, tab to carriage return) separates, compared as they are. A run is
    a stretch of at least 12 words and two periods that repeats its first ``period`` words, as few as
    possible, and can't be extended. ``runs`` is sorted by start, then period; ``collapsed`` joins the
    kept words by single spaces. A null text has no words. Rows with equal ids stay separate rows; other
    columns are ignored.
    """
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                texts = [text.split() for text in rows["text"].to_pylist()]
                text, start, end, period = text_runs(texts)
                bounds = np.searchsorted(text, np.arange(len(texts) + 1))
                collapsed = []
                for words, a, b in zip(texts, bounds[:-1].tolist(), bounds[1:].tolist()):
                    if b > a:
                        marks = np.zeros(len(words) + 1, np.int64)
                        np.add.at(marks, start[a:b] + period[a:b], 1)
                        np.add.at(marks, end[a:b], -1)
                        words = [words[i] for i in np.flatnonzero(np.cumsum(marks)[:-1] == 0).tolist()]
                    collapsed.append(b" ".join(words))
                runs = pa.StructArray.from_arrays([pa.array(x) for x in (start, end - start, period)],
                                                  names=["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], pa.array(list(map(len, texts)), pa.int64()),
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), runs).cast(run_type), pa.array(collapsed, pa.binary())],
                    names=["doc_id", "n_words", "runs", "collapsed"])

    texts = doc_texts(docs).select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(search, SCHEMA).withColumn("collapsed", F.col("collapsed").cast("string"))


def run_digests(runs: DataFrame) -> DataFrame:
    """One row per text of :func:`find_periodic_runs`: number of runs, the longest one, and digests of all.

    Of equally long runs the first counts, then the one with the smaller period.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("n"), r["start"].alias("start"),
                                                                 r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    length = -F.col("longest.n")
    return runs.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"),
        length.alias("length"), F.col("longest.period").alias("period"),
        F.floor(1000 * length / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
