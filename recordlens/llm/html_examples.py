"""Labelled pages to train the main-text model on.

The pages are put together from common layouts.  ``data-main`` marks the block
elements that are the article (1) or not (0); it holds for what is inside too.
"""

from __future__ import annotations

import random

CONTENT = [
    '<article data-main="1">{}</article>', '<main data-main="1"><article class="post">{}</article></main>', '<main data-main="1">{}</main>',
    '<div class="content" data-main="1">{}</div>', '<div id="main-content" data-main="1">{}</div>', '<div class="entry-content" data-main="1">{}</div>',
    '<div class="article-body" data-main="1">{}</div>', '<section class="story text" data-main="1">{}</section>', '<div><div data-main="1">{}</div></div>',
    '<div class="post-body" data-main="1">{}</div>', '<div class="page"><div class="body" data-main="1">{}</div></div>',
]
# Layout parts around or inside an article: {l} links, {t} a short text, {p} paragraphs.
OTHER = [
    "<nav>{l}</nav>", '<div class="nav menu">{l}</div>', '<ul id="menu">{l}</ul>', '<div class="breadcrumb">{l}</div>', "<header><h2>{t}</h2>{l}</header>",
    '<header class="site-header"><p>{t}</p></header>', '<div id="header"><h1>{t}</h1></div>', "<footer>{t}</footer>", "<footer><p>{t}</p>{l}</footer>",
    '<div class="footer copyright"><p>{t}</p></div>', "<aside><h3>{t}</h3>{l}</aside>", "<aside>{p}</aside>", '<div class="sidebar">{p}</div>',
    '<div id="sidebar" class="widget">{l}<p>{t}</p></div>', '<div class="ad">{t}</div>', '<div class="ads advertisement">{p}</div>',
    '<div class="advert banner"><p>{t}</p></div>', '<div class="sponsored promo">{p}</div>', '<div class="cookie-notice"><p>{t}</p></div>',
    '<div class="consent notice banner">{p}</div>', '<div role="alert" class="notice">{t}</div>', '<div class="newsletter subscribe"><p>{t}</p></div>',
    '<form><p>{t}</p></form>', '<form class="search login"><div>{t}</div></form>', '<div class="comments"><h3>{t}</h3><div class="comment">{p}</div></div>',
    '<section id="comments"><ul><li class="comment">{p}</li><li>{p}</li></ul></section>', '<ol class="comment-list"><li><p>{t}</p></li></ol>',
    '<div class="related"><h3>{t}</h3>{l}</div>', '<div class="share social">{l}</div>', '<div class="popup modal"><p>{t}</p></div>', '<div class="tags meta">{l}</div>',
]
# Names that pages give to parts beside the article, by what the part holds.
NAMED = {
    "{l}": "navbar navigation topbar toolbar breadcrumbs pagination pager toc menu links related recommended trending popular tags share social archive",
    "<p>{t}</p>": "gdpr cookie cookies consent notice alert banner disclaimer privacy popup modal overlay newsletter subscribe signup masthead copyright legal colophon",
    "{p}": "disqus comment comments respond replies reply discussion sidebar rail widget advert advertisement ads adsense sponsor sponsored promo promoted taboola outbrain",
}
# Names of elements around an article.
ARTICLE_NAMES = "article post story entry content main body text page-content post-content article-content story-body entry-body markdown-body blog-post news-text".split()


def _words(rng: random.Random, low: int, high: int) -> str:
    words = ["".join(rng.choice(["an", "or", "te", "li", "so", "me", "ra"]) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(low, high))]
    return " ".join(words).capitalize()


def _article(rng: random.Random) -> str:
    parts = [f"<h1>{_words(rng, 2, 12)}</h1>"] if rng.random() < 0.8 else []
    if rng.random() < 0.15:
        parts = [f"<header>{''.join(parts)}<p>{_words(rng, 2, 8)}</p></header>"]
    for _ in range(rng.randint(1, 9)):
        kind, text = rng.random(), ". ".join(_words(rng, 1, 25) for _ in range(rng.choice([1, 2, 3, 5, 40]))) + "."
        if rng.random() < 0.15:  # lists of names, tables as text and the like have no sentences
            text = text.replace(".", " |")
        if kind < 0.7:
            parts.append(f"<p>{text}</p>")
        elif kind < 0.76:
            parts.append(f'<p>{_words(rng, 1, 9)} <a href="/x">{_words(rng, 1, 4)}</a> {text}</p>')
        elif kind < 0.84:
            parts.append(f"<h2>{_words(rng, 1, 6)}</h2><p>{text}</p>")
        elif kind < 0.9:
            parts.append(f"<ul><li>{text}</li><li>{_words(rng, 1, 9)}</li></ul>")
        elif kind < 0.94:
            parts.append(f"<blockquote><p>{text}</p></blockquote>")
        elif kind < 0.97:
            parts.append(f"<table><tr><td>{_words(rng, 1, 3)}</td><td>{_words(rng, 1, 3)}</td></tr></table>")
        else:
            parts.append(f"<div>{text}</div>")
    if rng.random() < 0.2:  # link lists may be part of an article
        parts.append(_links(rng))
    if rng.random() < 0.3:
        parts.insert(rng.randint(1, len(parts)), _other(rng))
    return "".join(parts)


def _links(rng: random.Random) -> str:
    return "<ul>" + "".join(f'<li><a href="/x">{_words(rng, 1, 3)}</a></li>' for _ in range(rng.randint(2, 7))) + "</ul>"


def _other(rng: random.Random) -> str:
    texts = "".join(f"<p>{_words(rng, 3, 40)}.</p>" for _ in range(rng.randint(1, 3)))
    layout = rng.choice(OTHER)
    if rng.random() < 0.6:
        inside = rng.choice(list(NAMED))
        name = rng.choice(NAMED[inside].split())
        inside = rng.choice([inside, inside, "{t}", "{p}", "<p>{t}</p>"])
        tag = rng.choice(["div", "div", "section"])
        layout = f'<{tag} {rng.choice(["class", "id"])}="{name}">{inside}</{tag}>'
    part = layout.format(l=_links(rng), t=_words(rng, 2, 14), p=texts)
    return part.replace(">", ' data-main="0">', 1)


def labelled_pages(count: int = 1000, seed: int = 11) -> list[str]:
    """``count`` labelled pages; the same for the same seed."""
    rng = random.Random(seed)
    pages = []
    for _ in range(count):
        before, after = ("".join(_other(rng) for _ in range(rng.randint(0, 4))) for _ in range(2))
        wrapper = rng.choice(["{}", '<div class="wrapper">{}</div>', '<div id="page" class="container">{}</div>'])
        if rng.random() < 0.1:  # an article without an element around it
            wrapper = "{}"
            article = "".join(f'<p data-main="1">{_words(rng, 5, 80)}.</p>' for _ in range(rng.randint(1, 6)))
        else:
            around = rng.choice(CONTENT) if rng.random() < 0.7 else f'<div class="{rng.choice(ARTICLE_NAMES)}" data-main="1">{{}}</div>'
            article = around.format(_article(rng))
        body = before + article + after
        pages.append(f"<html><body>{wrapper.format(body)}</body></html>")
    return pages
