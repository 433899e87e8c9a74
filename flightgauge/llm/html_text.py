"""Main text of web pages by the distribution of text over their lines.

Markup is stripped first: each block element becomes a line, and elements that
never hold the article (menus, headers, footers, sidebars, notices, adverts,
forms, scripts, reader comments) leave a gap of empty lines. Elements whose end tag
is missing end where HTML says they do. Then text lengths are summed over a sliding
window of lines. Text starts where the sum surges above a threshold and ends where it
dives to nothing; all lines between are kept, however short. So are short lines beyond a
gap that stand in the same element as most of the text, such as a headline above a
share bar. Where a page marks its article as such, only lines in it are looked at.

A null or empty page has an empty text, as has a page without any. Cut-off pages
are read as far as they go. Repeated rows are treated alike.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame

from flightgauge.llm.texts import map_texts

#: Lines in the sliding window, and the characters in it that make a surge.
WINDOW, SURGE = 3, 80
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)(?:>|\Z)""", re.S)
_LABELS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements whose content is not markup, or never shown.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "object", "svg", "math", "select"}
#: Elements that never hold the main text.
OTHER = {"nav", "header", "footer", "aside", "form", "button", "dialog", "menu"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
ARTICLE = {"article", "main"}
#: Words in an element's class, id or role that mark it as something else than the main text.
MARKS = {"ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo", "cookie", "cookies",
         "consent", "notice", "banner", "popup", "modal", "nav", "navbar", "navigation", "menu", "breadcrumb",
         "breadcrumbs", "sidebar", "header", "footer", "masthead", "share", "sharing", "social", "related",
         "newsletter", "subscribe", "pagination", "search", "complementary", "contentinfo"}
#: Words that mark an element as part of the article all the same, and those of reader comments, which it never holds.
ARTICLE_MARKS = {"article", "post", "entry", "content", "story"}
COMMENT_MARKS = {"comment", "comments", "replies", "disqus"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that may lack an end tag, and the start tags that end them; any block ends a paragraph.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"},
            "td": {"td", "th", "tr", "tbody", "tfoot"}, "th": {"td", "th", "tr", "tbody", "tfoot"},
            "thead": {"tbody", "tfoot"}, "tbody": {"tbody", "tfoot"}, "option": {"option", "optgroup"}}


def is_other(name: str, attributes: str) -> bool:
    """Whether an element holds something else than the main text."""
    if name in OTHER:
        return True
    if not attributes or name in ARTICLE or name in HEADINGS or name in ("html", "body"):
        return False
    words = {w.lower() for m in _LABELS.finditer(attributes) for w in _WORDS.findall("".join(filter(None, m.groups())))}
    return bool(words & COMMENT_MARKS) or bool(words & MARKS) and not words & ARTICLE_MARKS


class Elements:
    """The elements open at a point of a page, outermost first: blocks, and whatever is being left out."""

    def __init__(self):
        self.names, self.numbers, self.count = [""], [0], Counter()
        self.opened = 0
        self.left_out = 0  # the depth of the element being left out, if any

    def start(self, name: str) -> None:
        """Open an element, after those that its start tag ends."""
        while self.names[-1] == "p" and name not in INLINE or name in ENDED_BY.get(self.names[-1], ()):
            self._pop()
        if name not in VOID:
            self.opened += 1
            self.names.append(name)
            self.numbers.append(self.opened)
            self.count[name] += 1

    def end(self, name: str) -> None:
        """Close the innermost element of this name and all within it; a stray end tag closes nothing."""
        while self.count[name]:
            if self._pop() == name:
                return

    def _pop(self) -> str:
        name = self.names.pop()
        self.numbers.pop()
        self.count[name] -= 1
        if len(self.names) <= self.left_out:
            self.left_out = 0
        return name

    def in_article(self) -> bool:
        return any(self.count[name] for name in ARTICLE)


def page_lines(page: str) -> tuple[list[str], list[bool], list[int]]:
    """The page's lines of text, "" for gaps, whether each is in a marked article, and the element that holds its block."""
    lines: list[str] = []
    marked: list[bool] = []
    holders: list[int] = []
    parts: list[str] = []
    elements = Elements()
    at = 0

    def end_line(gap: bool = False) -> None:
        text = " ".join("".join(parts).split())
        parts.clear()
        found = [text] * bool(text) + [""] * (WINDOW * gap)
        lines.extend(found)
        marked.extend([elements.in_article()] * len(found))
        holders.extend([elements.numbers[-2] if len(elements.numbers) > 1 else 0] * len(found))

    while True:
        tag = _MARKUP.search(page, at)
        if not elements.left_out:
            parts.append(html.unescape(page[at:tag.start() if tag else len(page)]))
        if not tag:
            break
        at = tag.end()
        if tag[2] is None:
            continue
        closing, name, attributes = bool(tag[1]), tag[2].lower(), tag[3]
        whole = attributes.endswith("/")
        if name in INLINE and not elements.left_out and (closing or whole or name in VOID or not is_other(name, attributes)):
            continue
        if not elements.left_out:
            parts.append(" ") if name == "br" else end_line()
        if closing:
            article = elements.in_article()
            elements.end(name)
            if article and not elements.in_article():
                end_line(gap=True)
        elif name in RAW:
            if not whole:
                end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
        elif name != "br" and not whole:
            elements.start(name)
            if not elements.left_out and name not in VOID:
                if is_other(name, attributes):
                    end_line(gap=not elements.in_article())
                    elements.left_out = len(elements.names) - 1
                elif name in ARTICLE and elements.count["article"] + elements.count["main"] == 1:
                    end_line(gap=True)
    end_line()
    return lines, marked, holders


def text_ranges(lengths: np.ndarray, surge: int) -> list[tuple[int, int]]:
    """Line ranges from each surge of the windowed text length to the next dive."""
    padded = np.concatenate([lengths, np.zeros(WINDOW, lengths.dtype)])
    sums = np.convolve(padded, np.ones(WINDOW, lengths.dtype))[WINDOW - 1:len(lengths) + WINDOW]
    filled = np.flatnonzero(np.diff(np.concatenate([[0], sums > 0, [0]])))
    return [(int(a), int(b)) for a, b in zip(filled[::2], filled[1::2], strict=True) if sums[a:b].max() >= surge]


def main_text(page: str) -> str:
    """The page's main text, its lines joined by a space."""
    lines, marked, holders = page_lines(page)
    if any(line and flag for line, flag in zip(lines, marked, strict=True)):
        inside = [i for i, flag in enumerate(marked) if flag]
        lines, holders = [lines[i] for i in inside], [holders[i] for i in inside]
    lengths = np.array([len(line) for line in lines], np.int64)
    if not lengths.any():
        return ""
    kept = np.zeros(len(lines), bool)
    for start, end in text_ranges(lengths, SURGE) or text_ranges(lengths, 1):
        kept[start:end] = True
    _, holder = np.unique(holders, return_inverse=True)
    kept |= holder == np.bincount(holder, lengths * kept).argmax()
    return " ".join(line for line, flag in zip(lines, kept.tolist(), strict=True) if flag and line)


def extract_text(pages: DataFrame, markup: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Add ``text``, the main text of each whole page, and ``n_chars``, its length."""

    def compute(pages: list) -> dict[str, list]:
        texts = [main_text(p.decode("utf-8", "replace")) if p else "" for p in pages]
        return {"text": texts, "n_chars": [len(t) for t in texts]}

    return map_texts(pages, lambda: compute, "text string, n_chars bigint", markup, keep)
