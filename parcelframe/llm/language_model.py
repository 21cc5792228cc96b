"""Scores of texts under a word bigram model that is learned from the corpus and kept in shards.

Documents are read in blocks. A block asks for each distinct word and word pair once, in the order of
their hashes, and every shard of the model answers for its range of hashes; so neither the model nor
the corpus is ever in one place. A shard is a two-level trie: words, and below each the words that
followed it. The positions of the followers are monotone and stored by Elias-Fano coding, the smoothed
probabilities as one byte each, all in flat arrays that can be mapped into memory as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.llm.corpus import doc_texts, stored, text_groups
from parcelframe.llm.hashing import text_chunks, word_hashes

BLOCK_DOCS = 3400
SHARD_BYTES = 32 << 20
END, START = np.uint64(0x9D5C0FB1A3E27461), np.uint64(0x3B1F8E6D5A94C207)
# Probabilities are stored as the number of these steps below 1, and 255 for an unknown pair.
CODE_STEP = 8 / 254


class EliasFano:
    """A non-decreasing sequence of integers in about two bits more than their average gap needs.

    The lower bits of each value are stored as they are, the upper ones as gaps in unary code.
    """

    def __init__(self, values: np.ndarray):
        n, top = len(values), int(values[-1])
        self.shift = max(0, (top // n).bit_length() - 1)
        self.low = (values & ((1 << self.shift) - 1)).astype(np.min_scalar_type((1 << self.shift) - 1))
        bits = np.zeros(-(-(n + (top >> self.shift) + 1) // 64) * 64, dtype=np.uint8)
        bits[(values >> self.shift) + np.arange(n)] = 1
        self.high = np.packbits(bits).reshape(-1, 8)
        self.before = np.concatenate([[0], np.cumsum(bits.reshape(-1, 64).sum(axis=1, dtype=np.int64))])

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        """The values at many positions: find the word of each one-bit, then the bit in it."""
        word = np.searchsorted(self.before, index, side="right") - 1
        ones = np.unpackbits(self.high[word], axis=1).cumsum(axis=1, dtype=np.uint8)
        bit = (ones <= (index - self.before[word])[:, None]).sum(axis=1)
        return ((word * 64 + bit - index) << self.shift) | self.low[index]


class BigramTrie:
    """Counts of words, and quantised probabilities of the words that follow each."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, context: np.ndarray, follower: np.ndarray, pairs: np.ndarray):
        """``context`` indexes ``words``; pairs are sorted by context and then by follower."""
        self.words, self.counts, self.followers = words, counts, follower
        size = np.bincount(context, minlength=len(words))
        self.pointers = EliasFano(np.concatenate([[0], np.cumsum(size)]))
        seen = np.bincount(context, weights=pairs, minlength=len(words))
        # Witten-Bell: a word with many different followers says little about the next one.
        self.trust = np.round(254 * seen / np.maximum(seen + size, 1)).astype(np.uint8)
        self.codes = np.minimum(np.round(-np.log10(pairs / seen[context]) / CODE_STEP), 254).astype(np.uint8)

    def pair_codes(self, context: np.ndarray, size: np.ndarray, follower: np.ndarray) -> np.ndarray:
        """Look followers up between the pointers of their context, by bisection.

        ``size`` is the number of consecutive queries for each of the ``context`` positions.
        """
        low = np.repeat(self.pointers[context], size)
        end = np.repeat(self.pointers[context + 1], size)
        high = end.copy()
        left = np.flatnonzero(low < high)
        while len(left):
            middle = (low[left] + high[left]) >> 1
            less = self.followers[middle] < follower[left]
            low[left[less]] = middle[less] + 1
            high[left[~less]] = middle[~less]
            left = left[low[left] < high[left]]
        codes, inside = np.full(len(follower), 255, dtype=np.uint8), np.flatnonzero(low < end)
        inside = inside[self.followers[low[inside]] == follower[inside]]
        codes[inside] = self.codes[low[inside]]
        return codes


def block_pairs(tokens: np.ndarray, lengths: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (word before, word) pairs of a block as sorted keys, and the key index of each token."""
    before = np.concatenate([[start], tokens[:-1]]).astype(np.uint64)
    before[np.cumsum(lengths) - lengths] = start
    return np.unique((before << np.uint64(32)) | tokens.astype(np.uint64), return_inverse=True)


def _blocks(texts: DataFrame, training: Column, shards: int) -> DataFrame:
    """One row per block with its documents as word numbers, and one per block and shard with its questions."""
    fields = {"block": pa.int64(), "shard": pa.int32()} | {
        name: pa.binary() for name in ("docs", "lengths", "tokens", "start", "words", "counts", "sizes", "followers", "pairs")}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_DOCS):
                rows = batch.slice(at, BLOCK_DOCS)
                parts, lengths = [], []
                for _, data, offsets in text_chunks(rows["text"].to_pylist()):
                    hashes, first = word_hashes(data, offsets)
                    parts.append(np.insert(hashes, first[1:], END))
                    lengths.append(np.diff(first) + 1)
                lengths = np.concatenate(lengths)
                words, tokens = np.unique(np.concatenate([*parts, [START]]), return_inverse=True)
                start, tokens = int(tokens[-1]), tokens[:-1]
                keys, which = block_pairs(tokens, lengths, start)
                train = np.repeat(rows["training"].to_numpy(zero_copy_only=False), lengths)
                counts = np.bincount(tokens[train], minlength=len(words)).astype(np.uint32)
                pairs = np.bincount(which[train], minlength=len(keys)).astype(np.uint32)
                context = (keys >> np.uint64(32)).astype(np.int64)
                sizes = np.bincount(context, minlength=len(words)).astype(np.uint32)
                followers = (words[(keys & np.uint64(0xFFFFFFFF)).astype(np.int64)] >> np.uint64(32)).astype(np.uint32)
                out = [{"block": block, "shard": -1, "docs": rows["doc_id"].to_numpy(zero_copy_only=False).astype(np.int64).tobytes(),
                        "lengths": lengths.tobytes(), "tokens": tokens.astype(np.uint32).tobytes(), "start": start.to_bytes(4)}]
                word_cut = np.searchsorted(words, np.array([(k << 64) // shards for k in range(1, shards)], dtype=np.uint64))
                word_cut = [0, *word_cut.tolist(), len(words)]
                pair_cut = np.searchsorted(context, word_cut).tolist()
                for shard in range(shards):
                    w, p = slice(*word_cut[shard:shard + 2]), slice(*pair_cut[shard:shard + 2])
                    out.append({"block": block, "shard": shard, "words": words[w].tobytes(), "counts": counts[w].tobytes(),
                                "sizes": sizes[w].tobytes(), "followers": followers[p].tobytes(), "pairs": pairs[p].tobytes()})
                yield pa.RecordBatch.from_pylist(out, schema=pa.schema(list(fields.items())))
                block += 1

    return texts.select("doc_id", "text", training.alias("training")).mapInArrow(
        read, ", ".join(f"{name} {'long' if name == 'block' else 'int' if name == 'shard' else 'binary'}" for name in fields))


def _answer(rows: pd.DataFrame) -> pd.DataFrame:
    """Build one shard of the model from the counts of all blocks and answer their questions."""
    def column(name: str, kind: type) -> list[np.ndarray]:
        return [np.frombuffer(v, kind) for v in rows[name]]

    asked, sizes, followers = column("words", np.uint64), column("sizes", np.uint32), column("followers", np.uint32)
    words, at = np.unique(np.concatenate(asked), return_inverse=True)
    counts = np.bincount(at, weights=np.concatenate(column("counts", np.uint32)), minlength=len(words)).astype(np.int64)
    pairs = np.concatenate(column("pairs", np.uint32))
    keep = pairs > 0
    keys = (np.repeat(at, np.concatenate(sizes)).astype(np.uint64) << np.uint64(32)) | np.concatenate(followers)
    keys, which = np.unique(keys[keep], return_inverse=True)
    trie = BigramTrie(words, counts, (keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(0xFFFFFFFF)).astype(np.uint32),
                      np.bincount(which, weights=pairs[keep], minlength=len(keys)))
    out, stop = [], 0
    for block, n, size, follower in zip(rows["block"], map(len, asked), sizes, followers):
        own = at[stop:stop + n]
        stop += n
        out.append((block, rows["shard"].iloc[0], counts[own].tobytes(), trie.trust[own].tobytes(),
                    trie.pair_codes(own, size, follower).tobytes(), 0, 0, 0, 0))
    out[0] = (*out[0][:5], int(counts.sum()), int((counts > 0).sum()), int((counts == 1).sum()), int((counts == 2).sum()))
    return pd.DataFrame(out, columns=["block", "shard", "counts", "trust", "codes", "n_tokens", "n_types", "n_once", "n_twice"])


def score_texts(spark: SparkSession, docs: DataFrame, training: Column) -> DataFrame:
    """Learn from the rows where ``training`` holds and score the whole text of every row.

    Tokens are the runs of characters other than white space, with A-Z as a-z, and one end per text; a
    null text has the end alone. Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.
    ``base_score`` is the log10 probability under unigrams with 0.1 added to each count. ``score`` is
    that of the model: a text follows, with equal chance, either the discounted unigrams or the
    bigrams interpolated with them. The mass of words that were never seen is shared among their
    estimated number. Followers are told apart by 32 bits of their hash, words by 64.
    """
    texts = doc_texts(docs)
    _, shards = text_groups(texts, SHARD_BYTES)
    blocks = stored(spark, _blocks(texts, training, shards), "blocks")
    kinds = "block long, shard int, counts binary, trust binary, codes binary, n_tokens long, n_types long, n_once long, n_twice long"
    answers = stored(spark, blocks.where("shard >= 0").select("block", "shard", "words", "counts", "sizes", "followers", "pairs")
                     .groupBy("shard").applyInPandas(_answer, kinds), "answers")
    total, types, once, twice = (v or 0 for v in answers.agg(*[F.sum(c) for c in ("n_tokens", "n_types", "n_once", "n_twice")]).first())
    discount = once / (once + 2 * twice) if once and twice else 0.5
    unseen = discount * types / max(once * once / (2 * max(twice, 1)), 1) / max(total, 1) if total else 1.0

    def score(questions: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        block, replies = questions.iloc[0], replies.sort_values("shard")
        counts, trust, codes = (np.frombuffer(b"".join(replies[c]), t) for c, t in (("counts", np.int64), ("trust", np.uint8), ("codes", np.uint8)))
        lengths, tokens = np.frombuffer(block["lengths"], np.int64), np.frombuffer(block["tokens"], np.uint32)
        keys, which = block_pairs(tokens, lengths, int.from_bytes(block["start"]))
        unigram = np.where(counts > 0, (counts - discount) / max(total, 1), unseen)
        context = (keys >> np.uint64(32)).astype(np.int64)
        share = np.where(codes < 255, 10.0 ** (-CODE_STEP * codes), 0.0)
        weight = trust[context] / 255
        bigram = np.log10(weight * share + (1 - weight) * unigram[(keys & np.uint64(0xFFFFFFFF)).astype(np.int64)])
        starts = np.cumsum(lengths) - lengths
        sums = lambda values: np.add.reduceat(values, starts)
        one, two = sums(np.log10(unigram)[tokens]), sums(bigram[which])
        high = np.maximum(one, two)
        return pd.DataFrame({
            "doc_id": np.frombuffer(block["docs"], np.int64), "n_tokens": lengths, "n_known": sums((counts > 0).astype(np.int64)[tokens]),
            "train_tokens": int(total), "base_score": sums(np.log10((counts + 0.1) / (total + 0.1 * (types + 1)))[tokens]),
            "score": high + np.log10((10.0 ** (one - high) + 10.0 ** (two - high)) / 2)})

    return (blocks.where("shard < 0").select("block", "docs", "lengths", "tokens", "start").groupBy("block")
            .cogroup(answers.select("block", "shard", "counts", "trust", "codes").groupBy("block"))
            .applyInPandas(score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"))
