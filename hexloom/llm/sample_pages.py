"""Web pages composed at random for training, with a mark on every element that is not main text."""

from __future__ import annotations

import random
from collections.abc import Iterator

SYLLABLES = "ba che der ent fi gor hu ion ka lem mo nat or pre qui ras sta ter un vel".split()
CONTENT = ('article', 'main', 'div class="content"', 'div id="main-content"', 'section class="post entry"', 'div class="article-body"')
# What surrounds an article, by element; the first word says how it is filled.
AROUND = (
    ("links", "nav"), ("links", 'div class="menu"'), ("links", 'ul class="navigation"'), ("links", 'div class="breadcrumbs"'),
    ("line", "header"), ("line", 'div class="banner"'), ("line", 'div class="ad"'), ("lines", 'div class="advert"'),
    ("line", 'div class="cookie-notice"'), ("line", 'div class="alert" role="alert"'), ("lines", 'aside'),
    ("lines", 'div class="sidebar"'), ("links", 'div id="sidebar"'), ("links", 'div class="related-posts"'),
    ("lines", 'section class="comments"'), ("lines", 'div id="comments"'), ("form", "form"), ("form", 'div class="newsletter"'),
    ("line", "footer"), ("links", "footer"), ("line", 'div class="footer"'), ("links", 'div class="share social"'),
)


def _words(rng: random.Random, least: int, most: int) -> str:
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(least, most))]
    return " ".join(words).capitalize() + "."


def _links(rng: random.Random) -> str:
    return "".join(f'<li><a href="#">{_words(rng, 1, 3)}</a></li>' for _ in range(rng.randint(2, 9)))


def _around(rng: random.Random) -> str:
    """An element that is not main text, marked as such."""
    kind, tag = rng.choice(AROUND)
    name = tag.split()[0]
    mark = tag.replace('class="', 'class="labeldrop ', 1) if 'class="' in tag else tag + ' class="labeldrop"'
    inside = {
        "links": lambda: _links(rng) if name == "ul" else f"<ul>{_links(rng)}</ul>",
        "line": lambda: _words(rng, 2, 25),
        "lines": lambda: "".join(f"<p>{_words(rng, 3, 50)}</p>" for _ in range(rng.randint(1, 6))),
        "form": lambda: f"<p>{_words(rng, 2, 12)}</p><input name=q>",
    }[kind]()
    return f"<{mark}>{inside}</{name}>"


def _article(rng: random.Random) -> str:
    parts = [f"<h1>{_words(rng, 1, 12)}</h1>"] if rng.random() < 0.9 else []
    for _ in range(rng.choice((0, 1, 2, 4, 8, 16))):
        text = _words(rng, *rng.choice(((1, 3), (5, 40), (40, 200))))
        parts.append(rng.choice(("<p>{}</p>",) * 8 + ("<p><b>{}<br>", "<h2>{}</h2>", "<blockquote>{}</blockquote>", "<ul><li>{}</li></ul>", "<pre>{}</pre>")).format(text))
        if rng.random() < 0.06:
            parts.append(_around(rng))
    tag = rng.choice(CONTENT)
    return f"<{tag}>{''.join(parts) or _words(rng, 5, 50)}</{tag.split()[0]}>"


def labelled_pages(n: int, seed: int = 0) -> Iterator[str]:
    """``n`` pages; elements of the class ``labeldrop`` are not main text, all others are or hold it."""
    rng = random.Random(seed)
    for _ in range(n):
        before = "".join(_around(rng) for _ in range(rng.randint(0, 4)))
        after = "".join(_around(rng) for _ in range(rng.randint(0, 4)))
        body = before + _article(rng) + after
        if rng.random() < 0.3:
            body = f'<div class="{rng.choice(("page", "wrapper", "container", "row"))}">{body}</div>'
        yield f"<html><head><title>{_words(rng, 1, 9)}</title></head><body>{body}</body></html>"
