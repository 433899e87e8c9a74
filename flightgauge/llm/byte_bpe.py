"""Byte-level BPE: encode whole texts to token ids and decode ids to text.

A pre-token (a match of the split pattern) is merged with a segment tree over
its byte positions. Each leaf holds the rank of the pair that starts there, and
each inner node the smallest rank below it, the leftmost one on ties. A merge
takes the root's pair and updates the leaves of the live neighbours, so a
pre-token of n bytes costs O(n log n) however long it is. Results for short
pre-tokens are remembered, since words repeat.

Null texts count as empty, which have no tokens. Texts may hold any characters;
strings that look like special tokens are ordinary text.
"""

from __future__ import annotations

import base64
import os
import struct
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from flightgauge.llm.pretokens import pretokens, space_chunks
from flightgauge.llm.texts import map_texts

#: Remembered pre-tokens (and chunks between spaces) per worker, and their longest in characters.
REMEMBERED, REMEMBERED_CHARS = 400_000, 40


def pack(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class ByteBpe:
    """A byte-level BPE vocabulary read from a file of base64 tokens and ranks."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            pairs = (line.split() for line in file if line.strip())
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = dict(zip(self.ranks.values(), self.ranks.keys(), strict=True))
        self._known: dict[str, bytes] = {}
        self._chunks: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one pre-token."""
        ranks = self.ranks
        if piece in ranks:
            return [ranks[piece]]
        n = len(piece)
        size = 1 << (n - 1).bit_length()
        none = len(ranks) * size * 4
        # A leaf's value orders by rank, then position: rank * size + position.
        rank = ranks.get
        tree = [none] * (2 * size)
        for i in range(n - 1):
            r = rank(piece[i:i + 2])
            if r is not None:
                tree[size + i] = r * size + i
        for i in range(size - 1, 0, -1):
            a, b = tree[2 * i], tree[2 * i + 1]
            tree[i] = a if a < b else b
        after = list(range(1, n + 1))
        before = list(range(-1, n - 1))
        while tree[1] < none:
            i = tree[1] % size
            gone = after[i]
            after[i] = end = after[gone]
            changed = [(gone, none)] if tree[size + gone] < none else []
            r = None
            if end < n:
                before[end] = i
                r = rank(piece[i:after[end]])
            changed.append((i, none if r is None else r * size + i))
            if i:
                j = before[i]
                r = rank(piece[j:end])
                value = none if r is None else r * size + j
                if value != tree[size + j]:
                    changed.append((j, value))
            for leaf, value in changed:
                leaf += size
                tree[leaf] = value
                while leaf > 1:
                    other = tree[leaf ^ 1]
                    if other < value:
                        value = other
                    leaf >>= 1
                    if tree[leaf] == value:
                        break
                    tree[leaf] = value
        ids, i = [], 0
        while i < n:
            ids.append(ranks[piece[i:after[i]]])
            i = after[i]
        return ids

    def _piece(self, piece: str) -> bytes:
        found = self._known.get(piece)
        if found is None:
            found = pack(self.merge(piece.encode("utf-8")))
            self._remember(self._known, piece, found)
        return found

    def _chunk(self, chunk: str) -> bytes:
        found = b"".join(map(self._piece, pretokens(" " + chunk)))
        self._remember(self._chunks, chunk, found)
        return found

    @staticmethod
    def _remember(known: dict[str, bytes], key: str, found: bytes) -> None:
        if len(key) <= REMEMBERED_CHARS:
            if len(known) >= REMEMBERED:
                known.clear()
            known[key] = found

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text as little-endian unsigned 32-bit integers."""
        chunks = space_chunks(text)
        if chunks is None:
            return b"".join(map(self._piece, pretokens(text)))
        known, chunk = self._chunks.get, self._chunk
        first = b"".join(map(self._piece, pretokens(chunks[0])))
        return first + b"".join([known(c) or chunk(c) for c in chunks[1:]])

    def decode(self, ids: bytes) -> bytes:
        """UTF-8 bytes of the text that ``ids`` (as ``encode`` returns them) stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=4)
def load(path: str) -> ByteBpe:
    """The vocabulary in ``path``, read once per Python process."""
    return ByteBpe(path)


def vocabulary_path(name: str, folder: str | None) -> str:
    """File ``name`` in ``folder``, by default the one TOKENIZER_DIR names on that machine."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode(docs: DataFrame, text: str = "text", vocabulary: str = "byte_bpe_50k.tiktoken",
           folder: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """Add ``token_ids`` (binary, little-endian unsigned 32-bit ids) and ``n_tokens``."""

    def make():
        bpe = load(vocabulary_path(vocabulary, folder))

        def compute(texts: list) -> dict[str, list]:
            ids = [bpe.encode(t.decode("utf-8", "replace")) if t else b"" for t in texts]
            return {"token_ids": ids, "n_tokens": [len(x) // 4 for x in ids]}
        return compute

    return map_texts(docs, make, "token_ids binary, n_tokens bigint", text, keep)


def encode_and_decode(docs: DataFrame, text: str = "text", vocabulary: str = "byte_bpe_50k.tiktoken",
                      folder: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """As ``encode``, with ``decoded`` (binary): the UTF-8 bytes that the ids decode to."""

    def make():
        bpe = load(vocabulary_path(vocabulary, folder))

        def compute(texts: list) -> dict[str, list]:
            ids = [bpe.encode(t.decode("utf-8", "replace")) if t else b"" for t in texts]
            return {"token_ids": ids, "n_tokens": [len(x) // 4 for x in ids],
                    "decoded": [bpe.decode(x) for x in ids]}
        return compute

    return map_texts(docs, make, "token_ids binary, n_tokens bigint, decoded binary", text, keep)
