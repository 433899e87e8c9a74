"""Splitting text into the pre-tokens of byte-level BPE vocabularies."""

from __future__ import annotations

import re

import regex
from tokenizers.pre_tokenizers import ByteLevel

#: The split pattern published with the vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LETTER, _NUMBER = r"[^\W\d_²³¹¼½¾]", r"[\d²³¹¼½¾]"
_european = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?{_LETTER}+| ?{_NUMBER}+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+").findall
#: Characters that the two patterns' modules might class differently.
_beyond = re.compile("[\x1c-\x1f\u0530-\U0010ffff]").search
_any = regex.compile(PATTERN).findall
_alphanumeric = regex.compile(r"[\p{L}\p{N}]").match
_level = ByteLevel(add_prefix_space=False)
_loose_space = re.compile(r" (?!\S)").search


def pretokens(text: str) -> list[str]:
    """Matches of ``PATTERN`` in ``text``, which together are the whole text.

    Latin, Greek and Cyrillic text takes a faster, equal pattern. Letters too
    new for the tokenizer libraries' Unicode tables count as symbols, as there.
    """
    if not _beyond(text):
        return _european(text)
    if any(not c.isalnum() and _alphanumeric(c) for c in set(text)):
        return [text[a:b] for _, (a, b) in _level.pre_tokenize_str(text)]
    return _any(text)


def space_chunks(text: str) -> list[str] | None:
    """``text.split(" ")`` if every space opens a pre-token, else None.

    Each chunk but the first then splits into the same pre-tokens alone, with
    its leading space, as within the text, so results for it can be remembered.
    """
    return None if _loose_space(text) else text.split(" ")
