"""Cut HTML into its leaf blocks of text, each with features of its place and its text."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

#: Elements without text for readers.
HIDDEN = frozenset(["script", "style", "template", "noscript", "title", "select", "option", "textarea", "button", "svg", "iframe", "object"])
VOID = frozenset(["area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"])
#: Elements that stay inside their block's text.
INLINE = frozenset([
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
])
#: Elements that end where the next one of their kind starts.
SELF_ENDING = frozenset(["p", "li", "dt", "dd", "tr", "td", "th", "option"])
#: Ancestors that become features.
PLACES = frozenset([
    "article", "main", "nav", "header", "footer", "aside", "form", "section", "ul", "ol", "table", "figure",
    "figcaption", "blockquote", "pre", "p", "h1", "h2", "h3", "h4", "address", "dialog",
])
#: Words in class, id or role that hint at a part of a page.
HINTS = {
    "ad": "ad ads advert advertisement sponsor sponsored promo promotion banner",
    "notice": "cookie cookies consent gdpr notice alert popup modal overlay newsletter subscribe subscription paywall",
    "side": "sidebar side widget related recommended popular trending more teaser rail complementary",
    "menu": "menu nav navigation navbar breadcrumb breadcrumbs pagination pager toolbar tabs skip toc",
    "comment": "comment comments reply replies respond discussion disqus thread",
    "share": "share sharing social follow login signup search tags meta byline author",
    "foot": "footer foot copyright legal contentinfo colophon",
    "top": "header masthead topbar logo branding",
    "content": "content article post entry story body text main page",
}
#: A class name with one of these says what the page has or lacks, not what an element is.
STATES = frozenset("has no not with without free hide hidden show is are enabled disabled open closed fixed left right".split())
_HINT_OF = {word: hint for hint, words in HINTS.items() for word in words.split()}
_SPLIT = re.compile(r"[^a-z]+")


def _hints(value: str) -> Iterator[str]:
    """Features of a class, id or role: a hint that is a whole name counts for itself, one within a longer name apart."""
    for name in value.lower().split():
        words = [w for w in _SPLIT.split(name) if w]
        kind = "hint" if len(words) == 1 else "part"
        if STATES.isdisjoint(words):
            yield from (f"{kind}:{_HINT_OF[w]}" for w in words if w in _HINT_OF)


@dataclass
class Block:
    """One leaf block: its text with single spaces, and the names of its features."""

    text: str
    features: list[str]


class _Blocks(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        # Open elements, each with all features that hold below it.
        self.open: list[tuple[str, frozenset[str]]] = [("", frozenset())]
        self.count: Counter[str] = Counter()
        self.forms = 0
        self.hidden = 0
        self.parts: list[str] = []
        self.linked = 0

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(text, [*self.open[-1][1], *_text_features(text, self.linked)]))
        self.parts, self.linked = [], 0

    def _close(self, at: int) -> None:
        for tag, _ in self.open[at:]:
            self.count[tag] -= 1
            self.hidden -= tag in HIDDEN
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag in ("br", "hr", "img"):
                self.parts.append(" ")
            return
        if tag not in INLINE:
            self.flush()
            if tag in SELF_ENDING:
                # Look no further up than the nearest element that may hold another of the kind.
                for at in range(len(self.open) - 1, 0, -1):
                    name = self.open[at][0]
                    if name == tag:
                        self._close(at)
                        break
                    if name not in INLINE:
                        break
        above = self.open[-1][1]
        found = {f"in:{tag}"} if tag in PLACES else set()
        if tag == "form":
            self.forms += 1
            found = {f"form:{self.forms}"}
        if tag == "header" and ("in:article" in above or "in:main" in above):
            found = {"in:article-header"}
        if tag != "body":
            for name, value in attrs:
                if name in ("class", "id", "role") and value:
                    found |= set(_hints(value))
        self.open.append((tag, above | found if found - above else above))
        self.count[tag] += 1
        self.hidden += tag in HIDDEN

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in VOID or not self.count[tag]:
            return
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                if tag not in INLINE:
                    self.flush()
                self._close(at)
                return
            if tag in INLINE and self.open[at][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if self.hidden:
            return
        self.parts.append(data)
        if self.open[-1][0] == "a":
            self.linked += len(data)


def _text_features(text: str, linked: int) -> list[str]:
    size = text.count(" ") + 1
    found = ["size:1" if size < 4 else "size:2" if size < 12 else "size:3" if size < 40 else "size:4", "always"]
    if linked * 2 > len(text):
        found.append("linked")
    if text[-1] in ".!?…\"”»":
        found.append("sentence")
    return found


def _place_forms(blocks: list[Block]) -> None:
    """A form counts as a place, unless it holds half of the page's text or more: then it frames the page."""
    held: Counter[str] = Counter()
    for block in blocks:
        held.update({f: len(block.text) for f in block.features if f.startswith("form:")})
    whole = sum(len(block.text) for block in blocks)
    for block in blocks if held else ():
        inside = any(2 * held[f] < whole for f in block.features if f in held)
        block.features = [f for f in block.features if f not in held] + ["in:form"] * inside


def page_blocks(html: str) -> list[Block]:
    """The leaf blocks of a page in its order; broken markup is read as far as it goes."""
    reader = _Blocks()
    reader.feed(html)
    reader.close()
    reader.flush()
    _place_forms(reader.blocks)
    return reader.blocks
