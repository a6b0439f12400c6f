"""Made-up web pages whose article is known, to learn what articles look like.

Pages mix the usual parts of web pages under the names that sites give them.
Words are random syllables, so that what a part says tells nothing about it,
but for a few words that such parts do have.
"""

from __future__ import annotations

import random

from tidemark.llm.page_blocks import MARK

# Class names or ids of each part, and words that occur in it.
ARTICLES = "content post entry-content article-body story main-content text article post-content body-text page-content"
PARTS = {
    "menu": ("nav navbar menu main-menu navigation breadcrumb breadcrumbs tabs links", "home about contact products blog news sitemap accueil startseite inicio"),
    "header": ("header site-header masthead topbar branding logo banner-top page-header", "welcome official site login search"),
    "footer": ("footer site-footer bottom copyright colophon legal footer-links", "© copyright rights reserved privacy terms imprint impressum"),
    "sidebar": ("sidebar side widget widget-area related related-posts aside popular recommended trending", "related popular recent more also read tags archive"),
    "notice": ("notice cookie cookie-notice consent gdpr alert banner cookie-banner popup modal message", "cookies cookie accept consent privacy policy browser subscribe"),
    "advert": ("ad ads advert advertisement sponsored promo promotion banner-ad adsbox sponsor", "sponsored advertisement buy now offer sale discount"),
    "form": ("form search newsletter subscribe login signup contact-form search-form", "email password name submit send subscribe search sign"),
    "comments": ("comments comment comment-list responses replies discussion comment-body reader-comments", "reply commented says ago comment comments like"),
    "share": ("share social share-buttons social-links byline meta post-meta author tags", "share tweet facebook print email by posted"),
}
ELEMENTS = {
    "menu": ("nav", "nav", "div", "ul"), "header": ("header", "div"), "footer": ("footer", "footer", "div"),
    "sidebar": ("aside", "aside", "div", "section"), "notice": ("div", "div", "section", "p"), "advert": ("div", "div", "aside", "p"),
    "form": ("form", "form", "div"), "comments": ("section", "div", "div", "ul"), "share": ("div", "p", "ul"),
}
SYLLABLES = "an be co de er en fi ga he in ka lo me nd on po re sh st th ti un ve wa".split()


class Layouts:
    """Draws pages with a generator of random numbers."""

    def __init__(self, seed: int) -> None:
        self.rng = random.Random(seed)
        self.made = ["".join(self.rng.choices(SYLLABLES, k=self.rng.randint(1, 4))) for _ in range(20_000)]
        self.vocabulary = self.made

    def pick(self, values: str | list | tuple):
        """One of the values, or of the words of a string."""
        values = values.split() if isinstance(values, str) else values
        return self.rng.choice(values)

    def chance(self, p: float) -> bool:
        """True with probability ``p``."""
        return self.rng.random() < p

    def words(self, low: int, high: int, known: str = "") -> str:
        """A sentence of random words; every third or so is one of the known ones, if there are any."""
        made = self.rng.choices(self.vocabulary, k=self.rng.randint(low, high))
        if known:
            made = [self.pick(known) if self.chance(0.3) else w for w in made]
        return " ".join(made).capitalize() + self.pick([".", ".", ""])

    def named(self, names: str) -> str:
        """A class or id attribute, or nothing."""
        return self.pick([f' class="{self.pick(names)}"', f' class="{self.pick(names)} {self.pick(SYLLABLES)}"', f' id="{self.pick(names)}"'])

    def part(self, kind: str) -> str:
        """A part of the page that is not the article."""
        names, known = PARTS[kind]
        tag = self.pick(ELEMENTS[kind])
        plain = tag in ("nav", "header", "footer", "aside", "form") and self.chance(0.5)
        start = f"<{tag}{'' if plain else self.named(names)}>"
        long = kind in ("comments", "sidebar", "notice", "advert") and self.chance(0.7)
        lines = []
        for _ in range(self.rng.randint(1, 6 if kind in ("menu", "comments", "sidebar") else 3)):
            line = self.words(8, 60, known) if long and self.chance(0.7) else self.words(1, 9, known)
            if kind in ("menu", "sidebar", "share") and self.chance(0.7):
                line = f'<a href="#">{line}</a>'
            inner = "li" if tag == "ul" or kind == "menu" and self.chance(0.6) else self.pick("p div h3 span span")
            lines.append(line if tag == "p" else f"<{inner}>{line}</{inner}>")
        return start + "".join(lines) + f"</{tag}>"

    def article(self) -> str:
        """The article, with a part of another kind in it now and then."""
        tag = self.pick("article article main div section div")
        named = "" if tag in ("article", "main") and self.chance(0.7) else self.named(ARTICLES)
        lines = [f"<h1 {MARK}>{self.words(2, 12)}</h1>"] if self.chance(0.8) else []
        verse = self.chance(0.1)
        for _ in range(self.rng.randint(5, 40) if verse else self.rng.randint(1, 11)):
            inner = self.pick("p p p p p p div h2 h3 li blockquote pre td")
            short = verse or inner in ("h2", "h3", "li", "td") or self.chance(0.4)
            # articles speak of privacy, sales and news too
            known = PARTS[self.pick(list(PARTS))][1] if self.chance(0.3) else ""
            line = self.words(1, self.pick([2, 4, 12]), known) if short else self.words(12, 120, known)
            if self.chance(0.1):
                line += f' <a href="#">{self.words(1, 4)}</a>'
            lines.append(f"<{inner} {MARK}>{line}" + ("" if inner == "p" and self.chance(0.2) else f"</{inner}>"))
            if self.chance(0.02 if verse else 0.07):
                lines.append(self.part(self.pick("advert share notice form sidebar")))
        if self.chance(0.15):
            lines.append(self.part("comments"))
        wrapped = f"<{tag}{named}>{''.join(lines)}</{tag}>"
        return f"<div{self.named('wrapper container page site layout row')}>{wrapped}</div>" if self.chance(0.3) else wrapped

    def page(self) -> str:
        """A whole page, written with few words, some of them much more often than others."""
        self.vocabulary = self.rng.choices(self.made, k=100) + self.rng.choices(self.made, k=5) * 10
        before = [k for k in ("notice", "header", "menu", "advert", "form", "sidebar", "share") if self.chance(0.4)]
        after = [k for k in ("share", "advert", "comments", "sidebar", "form", "menu", "notice", "footer") if self.chance(0.4)]
        self.rng.shuffle(before)
        return "<body>" + "".join([*map(self.part, before), self.article(), *map(self.part, after)]) + "</body>"
