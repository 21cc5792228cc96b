"""Token ids of whole texts, with each distinct word encoded once."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from parcelframe.llm.hashing import prefix_hash, range_hash

END_ID = 0
VOCABULARY_FILE = "byte_bpe_50k.json"
# Longer pieces are encoded each time.
LONGEST_KNOWN = 256
# First bytes of characters among which are white space and the mark that stands for a space.
_MAYBE_SPACE = np.zeros(256, dtype=bool)
_MAYBE_SPACE[[0xC2, 0xE1, 0xE2, 0xE3]] = True


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string or binary column without nulls, and where each text starts and ends."""
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    _, ends, data = texts.buffers()
    bounds = np.frombuffer(ends, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data or b"", np.uint8)[bounds[0]:bounds[-1]]
    return data, bounds - bounds[0]


def text_slices(batch: pa.RecordBatch, size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of whole rows whose column ``text`` holds about ``size`` bytes, or one longer text."""
    _, bounds = text_bytes(batch["text"])
    cuts = np.flatnonzero(np.diff(bounds[:-1] // size)) + 1
    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
        if b > a:
            yield batch.slice(a, b - a)


class PieceEncoder:
    """Ids of texts, put together from the ids of their pieces.

    A piece starts at each single space or line break (``breaks``) between two visible characters. Tokenizers that never join
    characters across such a place encode pieces independently, so a piece that occurs again needs no
    second encoding. Known pieces are found by hash in a table of ``2**table_bits`` places, where a new
    one replaces the old; all are dropped when there are more than ``max_pieces``. That bounds the
    memory and changes no result.

    ``encode_texts`` gives the ids of each of several texts. ``opens`` marks the ids whose text starts with
    a character of ``breaks``: many new pieces are encoded as one text and told apart by these marks.
    """

    def __init__(self, encode_texts: Callable[[list[str]], list[list[int]]], opens: np.ndarray, max_pieces: int = 2_000_000,
                 table_bits: int = 21, breaks: bytes = b" \n"):
        self.encode_texts, self.opens, self.max_pieces = encode_texts, opens, max_pieces
        self.mask = np.uint64((1 << table_bits) - 1)
        self.breaks = np.isin(np.arange(256), list(breaks))
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(int(self.mask) + 1, dtype=np.uint64)
        self.number = np.zeros(int(self.mask) + 1, dtype=np.int32)
        # Piece 0 is the end of a text.
        self.flat, self.used = np.full(1 << 20, END_ID, dtype=np.uint32), 1
        self.starts, self.pieces = np.array([0, 1] + [0] * (1 << 16), dtype=np.int64), 1

    def _learn(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, plain: np.ndarray) -> np.ndarray:
        """Encode new pieces; returns their numbers. ``plain`` pieces hold white space at their start alone."""
        raw = data.tobytes()
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        texts = [raw[a:b] for a, b in zip(start[order].tolist(), end[order].tolist())]
        split = int(plain.sum())
        joined = [b"".join(texts[i:min(i + 500, split)]) for i in range(0, split, 500)]
        ids = self.encode_texts([t.decode("utf-8", "replace") for t in joined + texts[split:]])
        together = np.array([i for part in ids[:len(joined)] for i in part], dtype=np.uint32)
        begin = np.flatnonzero(self.opens[together])
        lengths = np.concatenate([np.diff(np.append(begin, len(together))),
                                  np.fromiter(map(len, ids[len(joined):]), np.int64, len(texts) - split)])
        new = np.concatenate([together, np.array([i for part in ids[len(joined):] for i in part], dtype=np.uint32)])
        while self.used + len(new) > len(self.flat):
            self.flat = np.concatenate([self.flat, np.empty_like(self.flat)])
        while self.pieces + len(lengths) >= len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
        self.flat[self.used:self.used + len(new)] = new
        self.starts[self.pieces + 1:self.pieces + 1 + len(lengths)] = self.used + np.cumsum(lengths)
        numbers = np.empty(len(order), dtype=np.int64)
        numbers[order] = self.pieces + np.arange(len(order))
        self.used += len(new)
        self.pieces += len(lengths)
        return numbers

    def ids(self, data: np.ndarray, bounds: np.ndarray, end_ids: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids start and end.

        :data:`END_ID` follows each text if ``end_ids`` is set.
        """
        if self.pieces > self.max_pieces:
            self._forget()
        white = np.concatenate([data <= 32, [True]])
        odd = np.concatenate([_MAYBE_SPACE[data], [True]])
        # Whether the character that ends at a byte is visible for certain.
        visible = ~white[:-1]
        visible[1:] &= ~(odd[:-2] & (data[1:] >= 128))
        visible[2:] &= ~(odd[:-3] & (data[2:] >= 128))
        cut = np.zeros(len(data) + 1, dtype=bool)
        opening = self.breaks[data]
        cut[1:-1] = opening[1:] & visible[:-1] & ~white[2:] & ~odd[2:]
        cut[bounds[1:] - 1] = False  # a space at the end of a text belongs to its last piece
        cut[bounds] = True
        start = np.flatnonzero(cut[:-1])
        end = np.append(start[1:], len(data))
        hashes = range_hash(prefix_hash(data), start, end) | np.uint64(1)
        slot = (hashes & self.mask ^ hashes >> np.uint64(40) & self.mask).astype(np.int64)
        short = end - start <= LONGEST_KNOWN
        number = self.number[slot].astype(np.int64)
        missing = np.flatnonzero((self.known[slot] != hashes) | ~short)
        if len(missing):
            key = hashes[missing]
            long = np.flatnonzero(~short[missing])
            key[long] = 2 * np.arange(len(long), dtype=np.uint64)
            _, first, which = np.unique(key, return_index=True, return_inverse=True)
            new = missing[first]
            spaces = np.concatenate([[0], np.cumsum(white[:-1] | (data == 0xE2))])
            a, b = start[new], end[new]
            plain = opening[a] & (spaces[b] - spaces[a] == 1) & visible[b - 1] & (b - a > 1)
            plain &= ~odd[np.minimum(a + 1, len(data))]
            learned = self._learn(data, a, b, plain)
            number[missing] = learned[which]
            self.known[slot[new]], self.number[slot[new]] = hashes[new], learned
            self.known[slot[new[~short[new]]]] = 0
        at = np.searchsorted(start, bounds)
        if end_ids:
            number = np.insert(number, at[1:], 0)
            at = at + np.arange(len(at))
        begin = self.starts[number]
        length = self.starts[number + 1] - begin
        stops = np.concatenate([[0], np.cumsum(length)])
        flat = self.flat[np.arange(stops[-1]) + np.repeat(begin - stops[:-1], length)]
        return flat, stops[at]


class TextEncoder(PieceEncoder):
    """Encode texts with a byte-level BPE tokenizer of the ``tokenizers`` library.

    The text form of a control token in a text counts as that token, or as plain text if
    ``control_as_text`` is set.
    """

    def __init__(self, path: str, max_words: int = 2_000_000, table_bits: int = 21,
                 control_as_text: bool = False):
        # A task has one core; threads of its own would only hold more memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = control_as_text
        opens = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        # The vocabulary writes a space as \u0120 and a line break as \u010a.
        opens[[i for piece, i in self.tokenizer.get_vocab().items() if piece[0] in "\u0120\u010a"]] = True
        super().__init__(lambda texts: [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)],
                         opens, max_words, table_bits)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text followed by :data:`END_ID`, as unsigned 32-bit integers."""
        flat, bounds = self.ids(*text_bytes(pa.array([text or "" for text in texts], pa.string())))
        return [flat[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


_encoders: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """The encoder of this Python worker, which keeps its known words from task to task."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]
