"""Synthetic labelled pages for training a default tree until labelled pages from a real crawl are available.

The features ignore a block's wording, so the texts are numbered placeholders. Each page is a random selection of
common sections in one of four styles: semantic tags, descriptive class names, bare `div` elements, or flat (no
wrappers). On a flat page, a block can only be classified by its own and its neighbours' word counts and links.
"""

from __future__ import annotations

from itertools import count
from random import Random

_STYLES = ("tags", "classes", "bare", "flat")


def generate_example_pages(
    num_pages: int = 400, seed: int = 0
) -> list[tuple[str, str]]:
    """Generate (HTML, main text) pairs."""
    rng = Random(seed)
    return [
        _PageBuilder(rng, _STYLES[i % len(_STYLES)]).write() for i in range(num_pages)
    ]


class _PageBuilder:
    def __init__(self, rng: Random, style: str):
        self._random = rng
        self._style = style
        self._serial = count()
        self._main = []
        self._paragraph = rng.choice(["p", "p", "div"])

    def write(self) -> tuple[str, str]:
        before = [
            self._part(
                "header", "masthead", f"<p>{self._words(1, 8)}</p>{self._links(1, 2)}"
            ),
            self._part("nav", "menu", self._links(1, 3)),
            self._part(
                "div",
                "cookie-notice",
                f"<p>{self._words(8, 35)}</p><p>{self._link(1, 3)}</p>",
            ),
            self._advert(),
            self._part(
                "nav", "breadcrumbs", " / ".join(self._link(1, 2) for _ in range(3))
            ),
        ]
        after = [
            self._part(
                "aside",
                "sidebar",
                f"<h3>{self._words(1, 3)}</h3>{self._links(3, 12)}{self._teaser()}",
            ),
            self._part(
                "section", "comments", f"<h2>{self._words(1, 3)}</h2>{self._comments()}"
            ),
            self._part("form", "newsletter", f"<p>{self._words(4, 20)}</p><input>"),
            self._advert(),
            self._part(
                "footer",
                "footer",
                "".join([*self._some([self._links(1, 3)]), f"<p>{self._words(3, 25)}"]),
            ),
        ]
        parts = [
            *self._some(before),
            self._part("article", "post", self._article(), unnamed=0),
            *self._some(after),
        ]
        return f"<html><body>{''.join(parts)}</body></html>", "\n".join(self._main)

    def _article(self) -> str:
        """Generate the article body.

        Lines of any length are main text, as are standalone links in a marked article. Ads and link lists are not.
        """
        tag = self._paragraph
        weighted_builders = [
            (9, lambda: self._kept(tag, self._words(20, 160))),
            (3, lambda: self._kept(tag, self._words(4, 20))),
            (2, lambda: self._kept(tag, self._words(1, 3))),
            (2, lambda: self._kept(tag, self._words(2, 40), link=self._words(1, 8))),
            (2, lambda: self._kept("h2", self._words(1, 8))),
            (1, lambda: f"<ul>{self._items('li', 15)}</ul>"),
            (1, lambda: self._advert()),
        ]
        if self._style in ("tags", "classes"):
            weighted_builders += [
                (1, lambda: f"<table><tr>{self._items('td', 4)}</table>"),
                (
                    1,
                    lambda: self._kept(tag, self._words(5, 60))
                    + self._kept(tag, "", link=self._words(1, 12)),
                ),
            ]
        weights, builders = zip(*weighted_builders)
        html = (
            self._kept("h1", self._words(1, 14)) if self._random.random() < 0.85 else ""
        )
        html += "".join(
            build()
            for build in self._random.choices(
                builders, weights, k=self._random.randint(1, 12)
            )
        )
        return html + (self._links(1, 8) if self._random.random() < 0.2 else "")

    def _items(self, tag: str, max_words: int) -> str:
        return "".join(self._kept(tag, self._words(1, max_words)) for _ in range(4))

    def _kept(self, tag: str, text: str, link: str = "") -> str:
        self._main.append(f"{text} {link}".strip())
        return f'<{tag}>{text} <a href="/">{link}</a></{tag}>'

    def _part(
        self, tag: str, class_name: str, inner_html: str, unnamed: float = 0.15
    ) -> str:
        """Render a section in the page's style.

        Even pages with descriptive markup use a bare `div` with probability `unnamed`. Flat pages model simple
        sites, so they omit some sections.
        """
        if self._style == "flat":
            return (
                ""
                if class_name in ("cookie-notice", "sidebar", "comments", "newsletter")
                else f"{inner_html}<hr>"
            )
        if self._style == "bare" or self._random.random() < unnamed:
            return f"<div>{inner_html}</div>"
        if self._style == "tags" and tag not in ("div", "section"):
            return f"<{tag}>{inner_html}</{tag}>"
        return f'<div class="{class_name}">{inner_html}</div>'

    def _advert(self) -> str:
        is_link = self._style in ("bare", "flat") or self._random.random() < 0.5
        return self._part(
            "div", "ad", self._link(2, 18) if is_link else self._words(2, 18), unnamed=0
        )

    def _comments(self) -> str:
        return "".join(
            f"<div><p>{self._link(1, 2)} {self._words(2, 4)}</p><p>{self._words(3, 60)}</p></div>"
            for _ in range(self._random.randint(1, 4))
        )

    def _teaser(self) -> str:
        return f"<p>{self._words(8, 40)}</p>" if self._random.random() < 0.5 else ""

    def _links(self, min_words: int, max_words: int) -> str:
        return f"<ul>{''.join(f'<li>{self._link(min_words, max_words)}</li>' for _ in range(self._random.randint(3, 6)))}</ul>"

    def _link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self._words(min_words, max_words)}</a>'

    def _words(self, min_words: int, max_words: int) -> str:
        return f"w{next(self._serial):04d}" + " words" * (
            self._random.randint(min_words, max_words) - 1
        )

    def _some(self, parts: list[str]) -> list[str]:
        sample_rate = self._random.choice([0, 0.5, 0.7, 0.9])
        return [part for part in parts if self._random.random() < sample_rate]
