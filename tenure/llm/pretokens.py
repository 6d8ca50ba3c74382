"""Subword pieces of texts, computed once for each distinct pre-token.

A pre-token here runs from a single space between two non-space characters to the next
such space.  Byte-level and word-start subword models never join pieces over that border,
so the pieces of a text are those of its pre-tokens, end to end.  Pre-tokens are told apart
by 64-bit hashes and each one new to a worker is encoded once.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable

import numpy as np

from tenure.llm.words import ByteSums

#: UTF-8 forms of white space outside ASCII, and of the block that stands for a space in word-start models.
_WIDE_SPACES = [b"\xc2\x85", b"\xc2\xa0", b"\xe1\x9a\x80", b"\xe2\x80\xa8", b"\xe2\x80\xa9", b"\xe2\x80\xaf",
                b"\xe2\x81\x9f", b"\xe2\x96\x81", b"\xe3\x80\x80", *(bytes([0xE2, 0x80, k]) for k in range(0x80, 0x8B))]
_ASCII_SPACE = np.zeros(256, dtype=bool)
_ASCII_SPACE[[9, 10, 11, 12, 13, 28, 29, 30, 31, 32]] = True


def _spaces(data: np.ndarray) -> np.ndarray:
    space = _ASCII_SPACE[data]
    raw = data.tobytes()
    for form in _WIDE_SPACES:
        at = raw.find(form)
        while at >= 0:
            space[at:at + len(form)] = True
            at = raw.find(form, at + len(form))
    return space


def pretoken_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each pre-token, its leading space included, and each text's bounds in them.

    An empty text has no pre-token.
    """
    space = _spaces(data)
    border = np.zeros(len(data), dtype=bool)
    border[1:-1] = (data[1:-1] == 32) & ~space[:-2] & ~space[2:]
    heads = offsets[:-1][np.diff(offsets) > 0]
    # a space next to the border of two texts has no neighbour there
    border[heads[heads > 0] - 1] = False
    border[heads] = True
    starts = np.flatnonzero(border)
    ends = np.append(starts[1:], len(data))
    return starts, ends[:len(starts)], np.searchsorted(starts, offsets, side="left")


class PieceStore:
    """Piece ids of every pre-token that this worker has met.

    It starts anew when it holds ``limit`` pre-tokens, which bounds its memory and changes no result.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], limit: int = 1_000_000):
        self.encode, self.limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(0, dtype=np.uint64)
        self.counts = np.zeros(0, dtype=np.int64)
        self.begins = np.zeros(0, dtype=np.int64)
        self.ids, self.used = np.zeros(1 << 16, dtype=np.uint32), 0

    def _add(self, keys: np.ndarray, texts: list[str]) -> None:
        pieces = self.encode(texts)
        counts = np.fromiter(map(len, pieces), np.int64, len(pieces))
        total = int(counts.sum())
        while self.used + total > len(self.ids):
            self.ids = np.concatenate((self.ids, np.zeros_like(self.ids)))
        self.ids[self.used:self.used + total] = np.fromiter((i for p in pieces for i in p), np.uint32, total)
        begins = self.used + np.cumsum(counts) - counts
        self.used += total
        at = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, at, keys)
        self.counts = np.insert(self.counts, at, counts)
        self.begins = np.insert(self.begins, at, begins)

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The place of each span's pre-token in ``counts`` and ``begins``; new ones are encoded."""
        hashes = ByteSums(data, fold=False).hashes(starts, ends)
        distinct, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.keys) + len(distinct) > self.limit:
            self._clear()
        at = np.searchsorted(self.keys, distinct)
        new = np.ones(len(distinct), dtype=bool)
        known = at < len(self.keys)
        new[known] = self.keys[at[known]] != distinct[known]
        if new.any():
            raw, spans = data.tobytes(), first[new]
            self._add(distinct[new], [raw[s:e].decode("utf-8", "replace")
                                      for s, e in zip(starts[spans].tolist(), ends[spans].tolist())])
            at = np.searchsorted(self.keys, distinct)
        return at[inverse]

    def ids_of(self, places: np.ndarray) -> np.ndarray:
        """The ids of the pre-tokens at these places, end to end."""
        counts = self.counts[places]
        shift = np.repeat(self.begins[places] - (np.cumsum(counts) - counts), counts)
        return self.ids[np.arange(len(shift)) + shift]


_STORES: dict[str, PieceStore] = {}


def worker_store(path: str) -> PieceStore:
    """This worker's store for the file of a byte-level merge table."""
    if path not in _STORES:
        _STORES[path] = PieceStore(byte_level_encoder(path))
    return _STORES[path]


def word_start_encoder(path: str) -> Callable[[list[str]], list[list[int]]]:
    """Encoder of a sentencepiece model file."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return lambda texts: model.encode(texts, num_threads=1)


def byte_level_encoder(path: str) -> Callable[[list[str]], list[list[int]]]:
    """Encoder with the vocabulary and added tokens of a byte-level ``tokenizers`` file.

    The ids are those of the ``tokenizers`` library; ``tiktoken`` finds them several times faster,
    since ids in these files follow the order of the merges.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    added = {x["content"]: x["id"] for x in model["added_tokens"]}
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
    ranks = {bytes(byte_of[c] for c in piece): i for piece, i in model["model"]["vocab"].items() if piece not in added}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    encoding = tiktoken.Encoding(os.path.basename(path), pat_str=pattern, mergeable_ranks=ranks, special_tokens=added)
    if added:
        return lambda texts: [encoding.encode(t, allowed_special="all") if any(a in t for a in added) else encoding.encode_ordinary(t)
                              for t in texts]
    return lambda texts: [encoding.encode_ordinary(t) for t in texts]
