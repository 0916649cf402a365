"""Labelled pages to learn text extraction from: known main text, set in many common page layouts.

Sites name the parts of a page in their own ways.  A model that saw only the pages
of a few sites would know only their names, so the text of labelled
pages is also set in layouts built from the names listed here.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from html import escape

# Elements as tag, #id and .class; an empty name is no element at all.
MAIN = ["article", "main", "article.post", "main#content", "div.article-body", "div#content", "div.post-content", "div.entry-content",
        "section.story", "div.main-text", "div.page-text", "td.content", "div.body-copy", "div#article", "section.text", "div.main", ""]
AROUND = ["", "div.wrapper", "div#page", "div.container", "div.row", "table", "section", "div.layout", "div"]
PARTS = {
    "menu": ["nav", "div.menu", "ul.navbar", "div#navigation", "div.breadcrumbs", "div.pagination", "nav.toc", "div.tags", "div#menu",
             "ul.nav"],
    "header": ["header", "div#header", "div.masthead", "div.site-title", "div.logo", "header.site-header", "div.top-bar"],
    "footer": ["footer", "div#footer", "div.site-footer", "div.copyright", "div.legal", "footer.page-footer"],
    "sidebar": ["aside", "div.sidebar", "div#secondary", "div.widget", "section.related", "div.popular", "aside.sidebar", "div.side"],
    "notice": ["div.cookie-notice", "div#consent", "div.banner", "div.alert", "div.notification", "div.popup", "dialog", "div.notice",
               "div.cookies", "section.notice", "div.disclaimer", "div.modal"],
    "advert": ["div.ad", "div.ads", "div.advert", "div.advertisement", "div.sponsored", "div.promo", "aside.ad", "section.promotion",
               "div.ad-slot"],
    "form": ["form", "form.search", "div.newsletter", "div.subscribe", "form.login", "div.signup", "form.contact"],
    "comments": ["section#comments", "div.comments", "div.comment-list", "ol.comments", "div.replies", "div.responses", "section.comments",
                 "div.discussion", "div#comments", "section.reader-comments"],
    "share": ["div.share", "div.social", "ul.social-links"],
}
_LISTED = {"menu", "share", "footer", "header", "sidebar"}
_IN_TEXT = ["advert", "notice", "sidebar", "share", "form", "comments"]


def element(name: str, content: str) -> str:
    if not name:
        return content
    tag, _, kind = name.partition("#")
    if kind:
        return f'<{tag} id="{kind}">{content}</{tag}>'
    tag, _, kind = name.partition(".")
    return f'<{tag} class="{kind}">{content}</{tag}>' if kind else f"<{tag}>{content}</{tag}>"


def _part(rng: random.Random, kind: str, texts: list[str]) -> str:
    """A part of a page that is not main text: links, a few words, or prose."""
    words = rng.choice(texts).split()
    some = lambda n: escape(" ".join(words[:rng.randint(1, n)]))
    prose = lambda: escape(" ".join(rng.choice(texts).split()[:rng.randint(3, 60)]))
    if kind == "comments":
        one = rng.choice(["div.comment", "li", "article.comment", "p", "div.reply"])
        content = element(rng.choice(["h2", "h3", "p"]), some(3)) + "".join(
            element(one, element(rng.choice(["p", ""]), prose())) for _ in range(rng.randint(1, 5)))
    elif kind == "form":
        content = element(rng.choice(["label", "p", "h3"]), some(6)) + "<input>" + element("button", some(2))
    elif kind in _LISTED and rng.random() < 0.7:
        links = [f'<a href="/{k}">{escape(w)}</a>' for k, w in enumerate(words[:rng.randint(2, 9)])]
        content = element("ul", "".join(element("li", link) for link in links)) if rng.random() < 0.7 else " ".join(links)
    else:
        content = element(rng.choice(["p", "", "div", "h3", "span"]), prose())
    return element(rng.choice(PARTS[kind]), content)


def _paragraph(rng: random.Random, text: str) -> str:
    kind = rng.choices(["p", "div", "li", "blockquote", "pre", "td", "h2", "h3", "figcaption", "dd"],
                       [20, 2, 2, 1, 1, 1, 2, 1, 1, 1])[0]
    inner = element(rng.choice(["b", "em", "a", "span", ""]), escape(text)) if rng.random() < 0.1 else escape(text)
    outside = {"li": "ul", "td": "table", "figcaption": "figure", "dd": "dl"}.get(kind, "")
    return element(outside, element(kind, inner))


def layouts(texts: list[str], number: int, seed: int = 0) -> Iterator[tuple[str, str]]:
    """``number`` pages as (html, main text), made of the given blocks of text."""
    rng = random.Random(seed)
    for _ in range(number if texts else 0):
        main = [" ".join(rng.choice(texts).split()[:rng.choice([2, 5, 10, 60, 100])]) for _ in range(rng.randint(1, 9))]
        content = [element(rng.choice(["h1", "h2"]), escape(main[0])), *(_paragraph(rng, text) for text in main[1:])]
        if rng.random() < 0.4:
            content.insert(rng.randint(1, len(content)), _part(rng, rng.choice(_IN_TEXT[:3]), texts))
        if rng.random() < 0.4:
            content.append(_part(rng, rng.choice(_IN_TEXT[3:]), texts))
        before = [_part(rng, kind, texts) for kind in ("notice", "header", "menu", "advert", "sidebar") if rng.random() < 0.5]
        after = [_part(rng, kind, texts) for kind in ("sidebar", "comments", "form", "advert", "notice", "footer") if rng.random() < 0.5]
        body = [*before, element(rng.choice(MAIN), "".join(content)), *after]
        if rng.random() < 0.5:
            body[1:-1] = [element(rng.choice(AROUND), "".join(body[1:-1]))]
        yield f"<html><body>{element(rng.choice(AROUND), ''.join(body))}</body></html>", "\n\n".join(main)
