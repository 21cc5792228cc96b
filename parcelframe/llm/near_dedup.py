"""Groups of near-duplicate documents.

MinHash bands bring similar documents together, odd sketches estimate how similar they are, and the
full shingle sets confirm every link. An odd sketch folds the MinHash values of a document into a
parity bitmap; the number of bits in which two bitmaps differ gives the similarity of the sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.llm.components import connected_components
from parcelframe.llm.corpus import broadcast_if_small, doc_texts, stored
from parcelframe.llm.hashing import mix, shingle_sets

# A pair of similarity 0.8 shares no band with a probability of 3 in a million, one of 0.85 with 2 in
# a thousand million.
BANDS, BAND_ROWS = 42, 6
SAMPLES = BANDS * BAND_ROWS
SKETCH_BITS = 512
BLOCK = 500
_MULTIPLIERS = np.random.default_rng(7).integers(0, 1 << 31, SAMPLES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_WEIGHTS = np.random.default_rng(8).integers(0, 1 << 62, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of :data:`SAMPLES` hash functions."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    parts = [(values[i:i + 1024] * _MULTIPLIERS).min(axis=0) for i in range(0, len(values), 1024)]
    return reduce(np.minimum, parts)


def band_keys(samples: np.ndarray) -> np.ndarray:
    keys = (samples.astype(np.uint64) * _WEIGHTS).reshape(BANDS, BAND_ROWS).sum(axis=1, dtype=np.uint64)
    return mix(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Parity of the number of MinHash values that fall on each bit, as 64-bit integers."""
    bits = mix(samples.astype(np.uint64) + _WEIGHTS) % np.uint64(SKETCH_BITS)
    parity = np.bincount(bits.astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(parity.astype(np.uint8), bitorder="little").view(np.int64)


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """Size, 128-bit digest, band keys and odd sketch of every document's shingle set."""
    schema = "doc_id long, n_shingles long, set_key binary, bands array<long>, sketch array<long>"

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                sizes, keys, bands, sketches = [], [], [], []
                for s in shingle_sets(rows["text"].to_pylist(), words):
                    sizes.append(len(s))
                    keys.append(hashlib.md5(s.tobytes()).digest() if len(s) else None)
                    samples = minhash(s) if len(s) else None
                    bands.append(band_keys(samples) if len(s) else None)
                    sketches.append(odd_sketch(samples) if len(s) else None)
                longs = pa.list_(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, longs),
                     pa.array(sketches, longs)], names=["doc_id", "n_shingles", "set_key", "bands", "sketch"])

    return docs.mapInArrow(sign, schema)


def estimated_similarity(a: str, b: str) -> Column:
    """Similarity of two sets from the number of differing bits of their odd sketches."""
    differing = sum((F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(SKETCH_BITS // 64)), F.lit(0))
    inner = F.greatest(1 - 2 * differing / SKETCH_BITS, F.lit(1e-6))
    return 1 + F.log(inner) / (2 * SAMPLES * -math.log(1 - 2 / SKETCH_BITS))


def candidate_links(spark: SparkSession, leaders: DataFrame, similarity: float, steps: int = 3) -> DataFrame:
    """Links that connect, directly or through others, all pairs which may reach ``similarity``.

    In every band with two or more documents, each is compared with the band's smallest id, the
    centre, and linked to it if it is within reach. A band is done when all are. Otherwise those out
    of reach go on to the next step, with the smallest of them as the centre, together with all that
    may be similar to one of them: distances add up, so these are not near the old centre. After
    ``steps`` steps, what is left of a band is linked as a whole; the full sets decide later. No band
    is gathered in one task and no pairs are built within it, however many documents it holds.
    """
    noise = 4 * math.sqrt(similarity * (1 - similarity) / SAMPLES)
    near = similarity - noise
    reach = max(0.0, near - (1 - similarity) - 2 * noise)
    pool = leaders.select("doc_id", F.explode("bands").alias("band"))
    sketches = leaders.select("doc_id", "sketch")
    centre_sketches = sketches.toDF("centre", "centre_sketch")
    found = None
    for step in range(steps):
        centres = (pool.groupBy("band").agg(F.min("doc_id").alias("centre"), F.count(F.lit(1)).alias("n"))
                   .where("n > 1").drop("n"))
        rows = pool.join(centres, "band").where("doc_id != centre")
        compared = stored(spark, rows.join(sketches, "doc_id").join(centre_sketches, "centre")
                          .select("band", "doc_id", "centre", estimated_similarity("sketch", "centre_sketch").alias("similarity")), "band-members")
        linked = F.col("similarity") >= (reach if step < steps - 1 else -math.inf)
        links = compared.where(linked).select(F.col("doc_id").alias("a"), F.col("centre").alias("b")).distinct()
        found = links if found is None else found.union(links)
        unlinked = compared.where(F.col("similarity") < reach).select("band").distinct()
        pool = compared.where(F.col("similarity") < near).join(unlinked, "band", "left_semi").select("doc_id", "band")
    return found


def linked_in_block(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets which are similar, directly or through others in the block.

    One set after the other is compared with all that no link has reached yet.
    """
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    _, values = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    ends = np.cumsum(sizes)
    mark = np.zeros(values.max() + 1, dtype=bool)
    open_, links, queue = np.ones(len(sets), dtype=bool), [], []
    for first in range(len(sets)):
        if not open_[first]:
            continue
        open_[first] = False
        queue = [first]
        while queue and open_.any():
            i = queue.pop()
            own = values[ends[i] - sizes[i]:ends[i]]
            mark[own] = True
            common = np.bincount(owner[mark[values]], minlength=len(sets))
            mark[own] = False
            union = sizes[i] + sizes - common
            for j in np.flatnonzero(open_ & (100 * common >= percent * union)).tolist():
                open_[j] = False
                links.append((i, j))
                queue.append(j)
    return links


def block_pairs(spark: SparkSession, texts: DataFrame, groups: DataFrame, words: int, block: int = BLOCK) -> DataFrame:
    """The shingle sets of candidate groups, dealt into pieces to compare and these into tasks.

    Groups of up to ``block`` documents are one piece. A larger one is dealt into blocks of about
    that size, and every two blocks are a piece, so its members are repeated once per block. The
    number of tasks follows from the repeated rows: each holds about two blocks.
    """
    groups = groups.union(groups.select("component_id", "component_id").distinct())
    sized = groups.groupBy("component_id").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    members = stored(spark, groups.join(sized, "component_id")
                     .select("doc_id", "component_id", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int").alias("own"), "blocks"), "members")
    tasks = max(1, (members.agg(F.sum(F.col("blocks").cast("long"))).first()[0] or 0) // (2 * block))

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for s in shingle_sets(batch["text"].to_pylist(), words)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("doc_id", "component_id", "own", "blocks")),
                                              pa.array(sets, pa.binary())],
                                             names=["doc_id", "component_id", "own", "blocks", "shingles"])

    sets = texts.join(broadcast_if_small(members), "doc_id").mapInArrow(
        with_sets, "doc_id long, component_id long, own int, blocks int, shingles binary")
    # The pair of blocks (i, j) gets the members of both.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (sets.select("*", other.alias("other"))
            .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
            .withColumn("task", F.pmod(F.xxhash64("component_id", "low", "high"), F.lit(tasks)))
            .select("task", "component_id", "low", "high", "doc_id", "shingles"))


def confirmed_links(spark: SparkSession, texts: DataFrame, groups: DataFrame, words: int, percent: int,
                    block: int = BLOCK) -> DataFrame:
    """Links between the members of candidate groups, confirmed on their full shingle sets.

    Every piece of :func:`block_pairs` is compared on its own and returns no more links than documents.
    """
    def confirm(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, part in rows.groupby(["component_id", "low", "high"], sort=False):
            ids = part["doc_id"].to_numpy()
            sets = [np.frombuffer(s, np.uint64) for s in part["shingles"]]
            found += [(ids[i], ids[j]) for i, j in linked_in_block(sets, percent)]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return block_pairs(spark, texts, groups, words, block).groupBy("task").applyInPandas(confirm, "a long, b long")


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles have a similarity of ``percent`` or more.

    Returns ``doc_id, n_shingles, component_id, kept`` for every row: the size of its set, the
    smallest id it is connected to by links, and whether it is that document itself. Letters A-Z count
    as a-z. A text of fewer words has one shingle, all of its words; a null text or one without words
    has none and stays alone. Rows that repeat an id are one document. Other columns are ignored.

    Documents with equal sets are grouped first, and one of each set goes through the search.
    """
    texts = doc_texts(docs)
    signed = stored(spark, signatures(texts, words), "signatures")
    leaders = signed.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("leader"))
    copies = stored(spark, signed.select("doc_id", "set_key", "n_shingles").join(leaders, "set_key", "left")
                    .select("doc_id", "n_shingles", F.coalesce("leader", "doc_id").alias("leader")), "copies")
    first = signed.where("n_shingles > 0").join(copies.where("doc_id = leader").select("doc_id"), "doc_id", "left_semi")
    first = stored(spark, first.select("doc_id", "bands", "sketch"), "leaders")
    candidates = connected_components(spark, candidate_links(spark, first, percent / 100))
    links = confirmed_links(spark, texts, candidates, words, percent)
    joined = connected_components(spark, links).withColumnRenamed("doc_id", "leader")
    component = F.coalesce("component_id", "leader")
    return (copies.join(joined, "leader", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the smallest id; all columns stay."""
    dropped = near_duplicate_groups(spark, docs, words, percent).where("not kept").select(F.col("doc_id").alias("dropped_id"))
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")
