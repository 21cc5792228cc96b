"""Token counts of texts under a unigram model, with shared work for words that begin alike."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from parcelframe.llm.corpus import doc_texts

PIECES_FILE = "piece_bpe_32k.model"
WORD_START = "▁"


def piece_scores(path: str) -> dict[str, float]:
    """Log-probability of every text piece of a SentencePiece vocabulary.

    The file ranks its pieces; their probabilities are taken to fall with the rank by Zipf's law.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / (rank + 1) for rank in range(len(pieces))))
    return {piece: -math.log(rank + 1) - total for rank, piece in enumerate(pieces)}


class PrefixCounter:
    """The number of pieces in the likeliest segmentation of words.

    Words are walked in sorted order, which is the depth-first order of their trie. The forward score
    of a node is the best score of any segmentation of its prefix; it is computed once and used by
    all words below the node. A letter that no piece covers takes one piece for each of its bytes.
    """

    def __init__(self, scores: dict[str, float], max_words: int = 500_000):
        self.scores, self.max_words = scores, max_words
        self.counts: dict[str, int] = {}
        self.unknown = min(scores.values()) - 10
        self.longest: dict[str, int] = {}  # piece with this ending
        for piece in scores:
            self.longest[piece[-2:]] = max(self.longest.get(piece[-2:], 0), len(piece))

    def learn(self, words: list[str]) -> None:
        """Store the counts of new words."""
        scores, longest, before = self.scores, self.longest, ""
        forward, pieces = [0.0], [0]
        for word in sorted(words):
            shared, limit = 0, min(len(before), len(word))
            while shared < limit and before[shared] == word[shared]:
                shared += 1
            del forward[shared + 1:], pieces[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                size = len(word[end - 1].encode("utf-8", "surrogatepass"))
                best, count = forward[end - 1] + size * self.unknown, pieces[end - 1] + size
                for start in range(max(0, end - longest.get(word[max(0, end - 2):end], 1)), end):
                    score = scores.get(word[start:end])
                    if score is not None and forward[start] + score > best:
                        best, count = forward[start] + score, pieces[start] + 1
                forward.append(best)
                pieces.append(count)
            self.counts[word] = pieces[-1]
            before = word

    def count(self, texts: list[str | None]) -> list[tuple[int, int]]:
        """(words, tokens) of every text; words are separated by white space."""
        if len(self.counts) > self.max_words:
            self.counts = {}
        split = [[WORD_START + w for w in (text or "").split()] for text in texts]
        new = {w for words in split for w in words if w not in self.counts}
        self.learn(list(new))
        return [(len(words), sum(map(self.counts.__getitem__, words))) for words in split]


def count_tokens(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id, n_words, n_tokens`` of every row and its whole text.

    A null text counts as an empty one and has no tokens. Other columns are ignored.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounter(piece_scores(vocabulary_path))
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                rows = batch.slice(at, 2000)
                words, tokens = zip(*counter.count(rows["text"].to_pylist()))
                yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                                                 names=["doc_id", "n_words", "n_tokens"])

    return doc_texts(docs).mapInArrow(count, "doc_id long, n_words long, n_tokens long")
