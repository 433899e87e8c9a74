"""Exact token counts of every prefix of a text, for truncation and budgets.

For a byte-level BPE vocabulary, a sequence of tokens is what the encoder gives
exactly if each neighbouring pair is: encoding the pair's own bytes returns the
same two tokens. So each prefix of a pre-token ends in one certain token, found
from the prefixes before it, and its count is one more than theirs. Adding up
the pre-tokens gives the count at every prefix of a text, from which any
truncation or budget question is answered without encoding again.

Null texts count as empty, with no tokens. The vocabulary's added special token
strings count as one token each where a text holds them whole.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightgauge.llm.byte_bpe import vocabulary_path
from flightgauge.llm.pretokens import pretokens, space_chunks
from flightgauge.llm.texts import map_texts

#: Remembered pre-tokens (and chunks between spaces) per worker, and their longest in characters.
REMEMBERED, REMEMBERED_CHARS = 1_000_000, 40
_space_runs = re.compile(r"\s{2,}").finditer


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself if printable."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class PrefixCounter:
    """Counts the tokens of prefixes by the vocabulary in a ``tokenizers`` JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_letters()
        to_bytes = lambda token: bytes(letters[c] for c in token)
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.merges = {(to_bytes(a), to_bytes(b)): rank for rank, (a, b) in enumerate(pairs)}
        special = [t["content"] for t in spec["added_tokens"]]
        self.tokens = {to_bytes(t) for t in spec["model"]["vocab"] if t not in special}
        self.longest = max(map(len, self.tokens))
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self._fits: dict[tuple[bytes, bytes], bool] = {}
        self._known: dict[str, bytes] = {}
        self._chunks: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> list[bytes]:
        """Tokens of a short piece by applying the lowest merge until none is left."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            ranks = [self.merges.get(pair, len(self.merges)) for pair in zip(parts, parts[1:], strict=False)]
            best = min(ranks)
            if best == len(self.merges):
                break
            i = ranks.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _pair_fits(self, left: bytes, right: bytes) -> bool:
        """Whether the encoder gives the bytes of two neighbours as these two tokens."""
        if len(self._fits) >= REMEMBERED:
            self._fits.clear()
        found = self._fits[left, right] = self.merge(left + right) == ([left, right] if left else [right])
        return found

    def piece_counts(self, piece: str) -> array:
        """Token counts of the prefixes of one pre-token that end after each character."""
        data = piece.encode("utf-8")
        last, count = [b""], [0]
        tokens, known, longest = self.tokens, self._fits.get, self.longest
        for end in range(1, len(data) + 1):
            for start in range(end - longest if end > longest else 0, end):
                token = data[start:end]
                if token not in tokens:
                    continue
                fits = known((last[start], token))
                if self._pair_fits(last[start], token) if fits is None else fits:
                    last.append(token)
                    count.append(count[start] + 1)
                    break
        if piece in ("'re", "'ve", "'ll"):  # cut short, these are a quote and a letter
            count[2] = 2
        if len(data) == len(piece):
            return array("i", count[1:])
        ends = [i for i in range(1, len(data) + 1) if i == len(data) or data[i] & 0xC0 != 0x80]
        return array("i", [count[i] for i in ends])

    def _piece(self, piece: str) -> bytes:
        found = self._known.get(piece)
        if found is None:
            found = self.piece_counts(piece).tobytes()
            self._remember(self._known, piece, found)
        return found

    def _joined(self, pieces: list[str]) -> bytes:
        """Counts over several pre-tokens in a row."""
        if len(pieces) == 1:
            return self._piece(pieces[0])
        total, out = 0, array("i")
        for piece in pieces:
            counts = array("i", self._piece(piece))
            out.extend([n + total for n in counts] if total else counts)
            total = out[-1]
        return out.tobytes()

    def _chunk(self, chunk: str) -> bytes:
        found = self._joined(pretokens(" " + chunk))
        self._remember(self._chunks, chunk, found)
        return found

    @staticmethod
    def _remember(known: dict[str, bytes], key: str, found: bytes) -> None:
        if len(key) <= REMEMBERED_CHARS:
            if len(known) >= REMEMBERED:
                known.clear()
            known[key] = found

    def _ordinary(self, text: str) -> np.ndarray:
        """Counts after 0, 1, ... characters of a text without special tokens."""
        if not text:
            return np.zeros(1, np.int32)
        chunks = space_chunks(text)
        if chunks is None:
            pieces = pretokens(text)
            parts = list(map(self._piece, pieces))
        else:
            known, chunk = self._chunks.get, self._chunk
            head = pretokens(chunks[0])
            parts = list(map(self._piece, head)) + [known(c) or chunk(c) for c in chunks[1:]]
        within = np.frombuffer(b"".join(parts), np.int32)
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        before = np.cumsum(within[np.cumsum(sizes) - 1]) - within[np.cumsum(sizes) - 1]
        counts = np.concatenate([np.zeros(1, np.int32), within + np.repeat(before, sizes).astype(np.int32)])
        for run in _space_runs(text):  # white space at the end of a prefix is one pre-token
            a, b = run.span()
            counts[a + 1:b + 1] = counts[a] + np.frombuffer(self._piece(run[0]), np.int32)
        return counts

    def counts(self, text: str) -> np.ndarray:
        """``counts[i]`` is the number of tokens of ``text[:i]``, for every i up to its length."""
        if self.special is None or not self.special.search(text):
            return self._ordinary(text)
        parts, total = [np.zeros(1, np.int32)], 0
        pieces = self.special.split(text)
        for i in range(0, len(pieces), 2):
            mark = pieces[i + 1] if i + 1 < len(pieces) else ""
            # A prefix that ends within the special string holds ordinary text only.
            part = self._ordinary(pieces[i] + mark[:-1])[1:] + np.int32(total)
            parts.append(part)
            if mark:
                total += int(self._ordinary(pieces[i])[-1]) + 1
                parts.append(np.array([total], np.int32))
        return np.concatenate(parts)


@lru_cache(maxsize=4)
def load(path: str) -> PrefixCounter:
    """The vocabulary in ``path``, read once per Python process."""
    return PrefixCounter(path)


def prefix_counts(docs: DataFrame, text: str = "text", vocabulary: str = "byte_bpe_50k.json",
                  folder: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """Add ``prefix_tokens`` (array of int): the token count after 0, 1, ... characters.

    Store the result to answer later questions with ``tokens_of_prefix`` and
    ``longest_prefix``.
    """

    def make():
        counter = load(vocabulary_path(vocabulary, folder))
        return lambda texts: {"prefix_tokens": [
            counter.counts(t.decode("utf-8", "replace") if t else "") for t in texts]}

    return map_texts(docs, make, "prefix_tokens array<int>", text, keep)


def tokens_of_prefix(chars: Column | int, counts: str = "prefix_tokens") -> Column:
    """Tokens of a stored text's first ``chars`` characters (of all, if it has fewer)."""
    return F.element_at(counts, F.least(F.lit(chars) + 1, F.size(counts)).cast("int"))


def longest_prefix(budget: Column | int, counts: str = "prefix_tokens") -> Column:
    """Characters of a stored text's longest prefix that has at most ``budget`` tokens."""
    fitting = F.transform(counts, lambda n, i: F.when(n <= F.lit(budget), i))
    return F.array_max(fitting)


def token_totals(docs: DataFrame, budget: int, text: str = "text", vocabulary: str = "byte_bpe_50k.json",
                 folder: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """Add what the prefix counts say of each text, without storing them.

    ``n_bytes`` and ``n_tokens`` of the whole text, and ``chars_in_budget``: the
    characters of its longest prefix with at most ``budget`` tokens.
    """

    def make():
        counter = load(vocabulary_path(vocabulary, folder))

        def compute(texts: list) -> dict[str, list]:
            totals, chars = [], []
            for t in texts:
                counts = counter.counts(t.decode("utf-8", "replace") if t else "")
                totals.append(int(counts[-1]))
                chars.append(len(counts) - 1 if totals[-1] <= budget
                             else int(np.flatnonzero(counts <= budget)[-1]))
            return {"n_bytes": [len(t or b"") for t in texts], "n_tokens": totals, "chars_in_budget": chars}
        return compute

    return map_texts(docs, make, "n_bytes bigint, n_tokens bigint, chars_in_budget bigint", text, keep)
