"""Labelled web pages to learn main text from.

The pages are composed from the parts that sites are made of, in varying
markup; the words are invented.  Each page comes with the text of its article.
"""

from __future__ import annotations

import random

_SOUNDS = ["ba", "den", "ti", "ro", "mal", "ser", "o", "lin", "qua", "ves", "tor", "ne", "ü", "é", "cion"]


#: Class names that tell what a page has or lacks.
_STATES = ["has-sidebar", "no-comments", "ad-free", "with-banner", "menu-open", "header-fixed", "sidebar-right", "page wide", "comments_closed"]


class _Writer:
    def __init__(self, seed: int):
        self.draw = random.Random(seed)
        self.html: list[str] = []
        self.main: list[str] = []

    def words(self, low: int, high: int, end: str = "") -> str:
        made = ["".join(self.draw.choices(_SOUNDS, k=self.draw.randint(1, 4))) for _ in range(self.draw.randint(low, high))]
        return " ".join(made).capitalize() + end

    def other(self, tag: str, *texts: str, hint: str = "") -> None:
        """A part that isn't the article."""
        inner = "".join(texts)
        self.html.append(f"<{tag}{f' class="{hint}"' if hint else ''}>{inner}</{tag}>")

    def text(self, tag: str, text: str) -> None:
        self.main.append(text)
        self.html.append(f"<{tag}>{text}</{tag}>")

    def links(self) -> str:
        return "".join(f"<li><a href='#'>{self.words(1, 3)}</a></li>" for _ in range(self.draw.randint(2, 8)))

    def maybe(self, share: float = 0.5) -> bool:
        return self.draw.random() < share


def _noise(w: _Writer) -> None:
    """One part that can stand between or beside the paragraphs of an article."""
    kind = w.draw.choice(["ad", "notice", "side", "share", "form", "figure"])
    prose = f"<p>{w.words(4, 40, '.')}</p>" if w.maybe() else w.words(3, 40, w.draw.choice(["", "."]))
    if kind == "form":
        w.other("form", f"<label>{w.words(1, 4)}</label><input><p>{w.words(2, 12, '.')}</p>")
    elif kind == "side":
        w.other(w.draw.choice(["aside", "div"]), f"<h3>{w.words(1, 4)}</h3>", prose, hint=w.draw.choice(["sidebar", "related", "widget", "widget-area", "side-column"]))
    elif kind == "share":
        w.other("div", f"<ul>{w.links()}</ul>", hint=w.draw.choice(["share social", "share-buttons"]))
    elif kind == "ad":
        w.other("div", prose, hint=w.draw.choice(["ad", "advert", "ads banner", "sponsored", "promo", "ad-slot", "top-banner"]))
    elif kind == "notice":
        w.other("div", prose, hint=w.draw.choice(["cookie-notice", "alert", "newsletter", "consent popup"]))


def labelled_page(seed: int) -> tuple[str, str]:
    """A page and the text of its article."""
    w = _Writer(seed)
    w.html.append(f"<!DOCTYPE html><html><head><title>{w.words(3, 8)}</title><style>p{{}}</style></head><body>")
    # Some pages stand in one element, even a form, with a class for their layout.
    wrap = w.draw.choice(["div", "div", "section", "form"]) if w.maybe(0.4) else ""
    if wrap:
        w.html.append(f"<{wrap} class='{w.draw.choice(_STATES)}'>")
    if w.maybe():
        w.other("header", f"<h1>{w.words(1, 3)}</h1>" if w.maybe(0.3) else "", w.words(2, 12), hint=w.draw.choice(["", "site-header"]))
    if w.maybe(0.8):
        w.other(*w.draw.choice([("nav", f"<ul>{w.links()}</ul>"), ("div", f"<ul>{w.links()}</ul>")]), hint=w.draw.choice(["", "menu", "nav-menu"]))
    for _ in range(w.draw.randint(0, 2)):
        _noise(w)
    tag, hint = w.draw.choice([("article", ""), ("article", "post"), ("main", ""), ("div", "content"), ("div", "entry story"), ("div", "entry-content"), ("div", "")])
    hint = f"{hint} {w.draw.choice(_STATES)}" if w.maybe(0.3) else hint
    w.html.append(f"<{tag} class='{hint}'>")
    inner_header = tag == "article" and w.maybe(0.3)
    w.html.append("<header>" if inner_header else "")
    w.text(w.draw.choice(["h1", "h1", "h2"]), w.words(2, 12, w.draw.choice(["", "."])))
    w.html.append("</header>" if inner_header else "")
    for _ in range(w.draw.choice([1, 2, 4, 12])):
        part = w.draw.random()
        if part < 0.75:
            w.text("p", w.words(1, w.draw.choice([3, 12, 90]), w.draw.choice([".", ".", "!!", ""])))
        elif part < 0.82:
            w.text(w.draw.choice(["h2", "h3"]), w.words(1, 6))
        elif part < 0.9:
            w.html.append("<ul>")
            for _ in range(w.draw.randint(2, 5)):
                w.text("li", w.words(2, 15))
            w.html.append("</ul>")
        elif part < 0.95:
            w.text(w.draw.choice(["blockquote", "pre"]), w.words(5, 40, "."))
        else:
            _noise(w)
    comments = "".join(f"<div><b>{w.words(1, 2)}</b><p>{w.words(3, 50, '.')}</p></div>" for _ in range(w.draw.randint(1, 5)))
    inside = w.maybe(0.3)
    if inside:
        w.other("section", comments, hint="comments")
    w.html.append(f"</{tag}>")
    if not inside and w.maybe():
        w.other(w.draw.choice(["section", "div"]), comments, hint=w.draw.choice(["comments", "comment-list", "discussion"]))
    for _ in range(w.draw.randint(0, 2)):
        _noise(w)
    if w.maybe(0.9):
        tag, hint = w.draw.choice([("footer", ""), ("footer", "site-footer"), ("div", "footer")])
        w.other(tag, w.draw.choice(["&copy; ", ""]), w.words(2, 25, "."), hint=hint)
    w.html.append(f"</{wrap}></body></html>" if wrap else "</body></html>")
    return "".join(w.html), " ".join(w.main)
