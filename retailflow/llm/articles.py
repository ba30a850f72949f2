"""Extract the article from web pages with boosted trees over DOM nodes.

The trees score each block element: does it hold any part of the article? They are
fitted once per job on labelled pages that this module composes from common layouts,
a fixed number of them. A page's decision is taken over its tree: what lies inside
a rejected element is rejected too, and the choice with the best total score wins.
"""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.llm.boosting import Trees, fit
from retailflow.llm.dom import Page, features

#: Composed pages for fitting, and tokens of tags and attributes that the trees may use.
TRAINING_PAGES, TOKENS = 300, 160
#: Cost of rejecting an element inside an accepted one.
LEAVE = 3.0
#: Pages scored together.
TOGETHER = 200

# Names that templates give to elements around the article and to the article itself.
AROUND = {
    "nav": ("nav", "menu", "navbar", "breadcrumb", "topbar", "navigation", "toc"),
    "header": ("header", "masthead", "banner", "site-header", "logo"),
    "footer": ("footer", "site-footer", "copyright", "colophon", "legal"),
    "aside": ("sidebar", "widget", "related", "recommended", "popular", "tags", "author-box", "more"),
    "div": ("ad", "ads", "advert", "advertisement", "sponsored", "promo", "cookie-notice", "cookie-banner", "consent",
            "notice", "alert", "newsletter", "subscribe", "signup", "share", "social", "popup", "modal", "sidebar",
            "comments", "comment", "comment-list", "disqus", "replies", "related", "menu", "footer", "header", "pagination"),
    "section": ("comments", "comment", "responses", "discussion", "related", "newsletter", "promo"),
    "form": ("search", "login", "contact", "subscribe", "comment-form"),
}
ARTICLE = (("article", ""), ("article", "post"), ("main", ""), ("main", "content"), ("div", "content"), ("div", "article-body"),
           ("div", "post-content"), ("div", "entry-content"), ("div", "story"), ("section", "article"), ("div", "main-text"))


def _compose(rng: random.Random) -> str:
    """A page of made-up words; each text of the article starts with the letter Q."""
    top, brief = rng.randint(2, 6), rng.random() < 0.35
    word = lambda: "".join(rng.choice(("a", "ne", "ri", "to", "l", "sha", "ent", "s")) for _ in range(rng.randint(1, top)))
    words = lambda low, high: " ".join(word() for _ in range(rng.randint(low, high)))

    def around() -> str:
        tag = rng.choice(list(AROUND))
        name = rng.choice(AROUND[tag])
        mark = rng.choice((f' class="{name}"', f' id="{name}"', "" if tag not in ("div", "section") else f' class="{name}"'))
        link = lambda: f"<li><a href='#'>{words(1, 3)}</a></li>"
        inside = rng.choice((lambda: "<ul>" + "".join(link() for _ in range(rng.randint(2, 9))) + "</ul>",
                             lambda: words(2, rng.choice((6, 25, 80))) + rng.choice((".", "")),
                             lambda: "".join(f"<p>{words(4, 40)}.</p>" for _ in range(rng.randint(1, 4))),
                             lambda: f"<h3>{words(1, 4)}</h3><div><p>{words(5, 30)}.</p></div>"))()
        return f"<{tag}{mark}>{inside}</{tag}>"

    def paragraph() -> str:
        sentences = 1 if brief else int(rng.paretovariate(0.9)) % 60 + 1
        text = "Q " + ". ".join(words(1, rng.choice((2, 12)) if brief else 30) for _ in range(sentences)) + "."
        kind = rng.random()
        if kind < 0.08:
            return f"<ul><li>{text}</li><li>Q {words(2, 12)}</li></ul>"
        return f"<blockquote>{text}</blockquote>" if kind < 0.12 else f"<h2>Q {words(1, 6)}</h2>" if kind < 0.2 else f"<p>{text}</p>"

    some = lambda most: "".join(around() for _ in range(rng.randint(0, most)))
    tag, name = rng.choice(ARTICLE)
    body = [f"<h1>Q {words(2, 12)}</h1>"] * (rng.random() < 0.8) + [paragraph() for _ in range(rng.choice((1, int(rng.paretovariate(0.7)) % (8 if brief else 50) + 1)))]
    if rng.random() < 0.4:
        body.insert(rng.randint(1, len(body)), around())
    article = f"<{tag}{name and f' class={name!r}'}>{''.join(body)}</{tag}>"
    if rng.random() < 0.4:
        article = f"<div class='{rng.choice(('wrapper', 'container', 'page', 'row'))}'>{some(2)}{article}{some(2)}</div>"
    return f"<html><body>{some(4)}{article}{some(4)}</body></html>"


def fit_trees(pages: int = TRAINING_PAGES, seed: int = 7) -> tuple[Trees, dict[str, int]]:
    rng = random.Random(seed)
    parsed = [Page(_compose(rng)) for _ in range(pages)]
    seen = Counter(token for page in parsed for node in page.nodes for token in node.tokens)
    vocabulary = {token: i for i, (token, _) in enumerate(sorted(seen.items(), key=lambda x: (-x[1], x[0]))[:TOKENS])}
    tables, labels = [], []
    for page in parsed:
        share = np.zeros((len(page.nodes), 2))
        for node, text, _ in page.blocks:
            share[node] += len(text) * text.startswith("Q "), len(text)
        for at in range(len(page.nodes) - 1, 0, -1):
            share[page.nodes[at].parent] += share[at]
        useful = share[:, 1] > 0
        tables.append(features(page, vocabulary)[useful])
        labels.append(share[useful, 0] > 0)
    table, label = np.concatenate(tables), np.concatenate(labels).astype(float)
    return fit(table, label, np.ones(len(label))), vocabulary


def decode(page: Page, scores: np.ndarray) -> np.ndarray:
    """Which nodes belong to the article: never one inside a rejected node, and the best total score.

    Leaving an accepted element within the page's body costs as much as a firm score,
    so that a part which merely looks unusual stays with the text around it.
    """
    accept, reject = scores.copy(), -scores
    accept[0], reject[0] = 0, -np.inf
    cost = [0.0 if node.tag in ("page", "html", "body") else LEAVE for node in page.nodes]
    for at in range(len(page.nodes) - 1, 0, -1):
        parent = page.nodes[at].parent
        reject[at] -= cost[parent]
        accept[parent] += max(accept[at], reject[at])
        reject[parent] += reject[at] + cost[parent]
    chosen = np.ones(len(page.nodes), dtype=bool)
    for at, node in enumerate(page.nodes[1:], 1):
        chosen[at] = chosen[node.parent] and accept[at] > reject[at]
    return chosen


def main_texts(pages: list[str], trees: Trees, vocabulary: dict[str, int]) -> list[str]:
    parsed = list(map(Page, pages))
    tables = [features(page, vocabulary) for page in parsed]
    scores = np.split(trees.score(np.concatenate(tables)), np.cumsum(list(map(len, tables)))[:-1])
    chosen = map(decode, parsed, scores)
    # Text outside all elements counts like text directly in the body, unless it is a mere sign left by broken markup.
    return ["\n".join(text for node, text, _ in page.blocks if kept[node] and (node or any(map(str.isalnum, text))))
            for page, kept in zip(parsed, chosen)]


def extract(pages: DataFrame, html: str = "html") -> DataFrame:
    """One row per page: ``page`` (all its columns) and ``text``, the article's blocks joined by line breaks.

    NULL, empty and article-free pages have an empty text. Repeated rows are each extracted.
    """
    trees, vocabulary = fit_trees()

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([found for at in range(0, len(batch), TOGETHER)
                             for found in main_texts(list(batch[at:at + TOGETHER]), trees, vocabulary)], dtype=object)

    return pages.select(F.struct("*").alias("page"), text(F.coalesce(F.col(html), F.lit(""))).alias("text"))
