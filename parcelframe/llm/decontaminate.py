"""Search of a corpus for passages of benchmark items, by DataFrame functions alone.

Spaced seeds find the places: a mask looks at some positions of a stretch of words and ignores the
others, so a replaced word breaks only the seeds that look at it. Around every hit, the item and
the document are compared word by word.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.llm.corpus import broadcast_if_small, stored

# Positions of a stretch that each mask looks at. In any 13 aligned words of which two at most
# differ, at least one seed that starts at an even word of the document is free of differences.
MASKS = ((0, 1, 2, 6, 7), (0, 1, 3, 6, 7))
STEP = 2
WINDOW = 13
SIMILARITY = 0.8


def words(text: Column) -> Column:
    """The runs of letters and digits of a text in lower case."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def short_masks(length: int, differing: int) -> list[tuple[int, tuple[int, ...]]]:
    """(first word, mask) of the seeds that find an item of ``length`` words if ``differing`` are replaced.

    The item is cut into pieces of two words. Of two pieces more than words may differ, at least two
    are free of differences, and there is a seed for every choice of them. Each must be looked up at
    every word of the document. Without differences, all words make one seed.
    """
    if not differing:
        return [(0, tuple(range(length)))]
    size = 2 if length > 2 * differing else 1
    pieces = [range(i, min(i + size, length)) for i in range(0, length, size)][:differing + 2]
    chosen = [[k for piece in some for k in piece] for some in combinations(pieces, len(pieces) - differing)]
    return [(places[0], tuple(k - places[0] for k in places)) for places in chosen]


def seeds(tokens: Column, step: int, masks: Iterable[tuple[int, ...]] = MASKS) -> Column:
    """(position, seed) for every ``step``-th word and every mask that fits in behind it."""
    def at(hashes: Column, mask: tuple[int, ...]) -> Column:
        starts = F.when(F.size(hashes) > mask[-1], F.sequence(F.lit(0), F.size(hashes) - mask[-1] - 1, F.lit(step)))
        return F.transform(F.coalesce(starts, F.array().cast("array<int>")),
                           lambda i: F.struct(i.alias("at"), F.xxhash64(F.lit(sum(1 << k for k in mask)), *[F.get(hashes, i + k) for k in mask]).alias("seed")))
    return once(F.transform(tokens, lambda w: F.hash(w)),
                lambda hashes: F.concat(*[at(hashes, mask) for mask in masks]))


def overlapping_items(spark: SparkSession, docs: DataFrame, benchmark: DataFrame,
                      window: int = WINDOW, similarity: float = SIMILARITY) -> DataFrame:
    """Pairs of a document and a benchmark item that share a passage.

    A passage is shared where ``window`` words in a row (a shorter item: all of its words) stand in
    the document too and at least the share ``similarity`` of them is equal, position by position.
    Case, punctuation and white space do not count. Returns ``doc_id, item_id, item_words,
    equal_words, doc_start``: the best alignment of the pair, with the word of the document at which
    the item begins there (negative where the document holds only a later part).

    Null or empty texts share nothing. Items of a few words are found wherever these stand, also by
    chance. Items with equal ids are searched for one by one and reported as
    one. Other columns of both tables are ignored.
    """
    items = stored(spark, benchmark.select(F.col("item_id"), words(F.col("text")).alias("item_words")).where(F.size("item_words") > 0)
                   .dropDuplicates(["item_id", "item_words"]).withColumn("item_key", F.xxhash64("item_id", "item_words")), "items")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), words(F.col("text")).alias("doc_words"))
    lengths = [row[0] for row in items.select(F.least(F.size("item_words"), F.lit(WINDOW))).distinct().collect()]
    short = {n: short_masks(n, n - math.ceil(n * similarity)) for n in sorted(lengths) if n < WINDOW}
    kinds = [items.where(F.size("item_words") >= WINDOW).select("item_key", F.explode(seeds(F.col("item_words"), 1)).alias("s"))]
    for n, masks in short.items():
        for first, mask in masks:
            kinds.append(items.where(F.size("item_words") == n)
                         .select("item_key", F.explode(seeds(F.col("item_words"), 1, [mask])).alias("s")).where(F.col("s.at") == first))
    item_seeds = stored(spark, reduce(DataFrame.union, kinds)
                        .select("item_key", F.col("s.at").alias("item_at"), F.col("s.seed").alias("seed")).distinct(), "item-seeds")
    everywhere = sorted({mask for masks in short.values() for _, mask in masks})
    looked_up = ([seeds(F.col("doc_words"), STEP)] if WINDOW in lengths or not short else []) + (
        [seeds(F.col("doc_words"), 1, everywhere)] if short else [])
    doc_seeds = (texts.select("doc_id", F.explode(F.concat(*looked_up)).alias("s"))
                 .select("doc_id", F.col("s.at").alias("doc_at"), F.col("s.seed").alias("seed")))
    hits = (doc_seeds.join(broadcast_if_small(item_seeds), "seed")
            .select("doc_id", "item_key", (F.col("doc_at") - F.col("item_at")).alias("doc_start")).distinct())
    hits = stored(spark, hits, "seed-hits")

    n = F.size("item_words")
    width = F.least(n, F.lit(window))
    equal = F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.when(
        (F.col("doc_start") + i >= 0) & (F.get("doc_words", F.greatest(F.col("doc_start") + i, F.lit(0))) == F.get("item_words", i)), 1).otherwise(0))
    summed = lambda values: F.aggregate(values, F.lit(0), lambda a, b: a + b)
    found = once(equal, lambda e: F.struct(
        summed(e).alias("equal_words"),
        F.array_max(F.transform(F.sequence(F.lit(0), n - width), lambda i: summed(F.slice(e, i + 1, width)))).alias("best")))
    return (texts.join(broadcast_if_small(hits), "doc_id").join(broadcast_if_small(items), "item_key")
            .select("doc_id", "item_id", "doc_start", n.alias("length"), width.alias("width"), found.alias("found"))
            .where(F.col("found.best") >= F.ceil(F.col("width") * similarity))
            .select("doc_id", "item_id", F.col("length").alias("item_words"), "found.equal_words", "doc_start")
            .groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("equal_words", "item_words", (-F.col("doc_start")).alias("back"))).alias("best"))
            .select("doc_id", "item_id", "best.item_words", "best.equal_words", (-F.col("best.back")).alias("doc_start")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, min_words: int = 1) -> DataFrame:
    """``docs`` without the documents that share a passage with a benchmark item; all columns stay.

    Items of fewer than ``min_words`` words remove nothing: an answer such as "yes" occurs in many documents.
    """
    found = overlapping_items(spark, docs, benchmark).where(F.col("item_words") >= min_words).select(F.col("doc_id").alias("found_id")).distinct()
    return docs.join(found, docs["doc_id"] == found["found_id"], "left_anti")
