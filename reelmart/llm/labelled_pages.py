"""Composed web pages whose main text is known, to train and test the block labeller.

Pages vary in layout, element and class names, length and language-like words, so that a
model has to learn from names, wording and position together instead of one site's template.
"""

from __future__ import annotations

import random
from collections.abc import Callable

from reelmart.llm.html_blocks import Block, leaf_blocks

#: Class and id names that sites give to each kind of section.
NAMES = {
    "main": "content main-content post post-content entry entry-content article article-body story story-body page-content text body-text".split(),
    "nav": "nav navbar menu main-menu top-nav navigation breadcrumbs breadcrumb site-nav tabs".split(),
    "header": "header site-header masthead page-header banner top-bar branding logo".split(),
    "footer": "footer site-footer page-footer bottom colophon copyright footer-links legal".split(),
    "sidebar": "sidebar side-bar widget widget-area related related-posts popular recent-posts tags rail secondary".split(),
    "notice": "cookie cookie-notice cookie-banner consent gdpr notice alert popup modal newsletter subscribe paywall".split(),
    "advert": "ad ads advert advertisement ad-slot sponsored sponsor promo promotion banner-ad adsbygoogle".split(),
    "form": "form search search-form login signup contact-form comment-form newsletter-form".split(),
    "comments": "comments comment-list comment comments-area responses replies discussion disqus-thread reader-comments".split(),
    "share": "share share-buttons social social-links follow".split(),
}
TAGS = {"nav": "nav", "header": "header", "footer": "footer", "sidebar": "aside", "form": "form"}

#: Usual wording of each kind of section.
PHRASES = {
    "nav": ["Home", "About us", "Contact", "News", "Products", "Blog", "Archive", "Help", "Login", "Sign up"],
    "header": ["Welcome to our site", "Skip to content", "Menu", "Your source for news", "Search"],
    "footer": ["© 2024 All rights reserved", "Privacy policy", "Terms of use", "Imprint", "Powered by", "Contact us"],
    "sidebar": ["Related articles", "Most read", "Popular posts", "Categories", "Recent comments", "Tags", "See also"],
    "notice": ["We use cookies to improve your experience", "Accept all cookies", "Subscribe to our newsletter", "Your browser is out of date"],
    "advert": ["Advertisement", "Sponsored", "Buy now", "Special offer, only today", "Order now and save 20%"],
    "form": ["Your name", "Email address", "Password", "Search", "Send", "Submit"],
    "comments": ["Reply", "3 comments", "Leave a comment", "Report", "Great article, thanks!", "I don't agree with this"],
    "share": ["Share on social media", "Tweet", "Share", "Print", "Email this"],
}


class _Composer:
    def __init__(self, seed: int):
        self.draw = random.Random(seed)
        letters = "".join(self.draw.sample("abcdefghijklmnoprstuvwzäéñöüßçø", 16))
        pieces = ["".join(self.draw.choices(letters, k=self.draw.randint(1, 3))) for _ in range(60)]
        self.words = ["".join(self.draw.choices(pieces, k=self.draw.randint(1, 3))) for _ in range(400)]

        # Articles are not always clean prose: some pages hold symbols, tables in text or repeats.
        self.noise = self.draw.choice(["", "", "", " |", "***", "$$$", "###", "&amp;&amp;&amp;", ",", " -", " 12", " &copy;"])

    def sentence(self, most: int = 25) -> str:
        words = self.draw.choices(self.words, k=self.draw.randint(1, most))
        if self.noise:
            words = [word + self.noise * (self.draw.random() < 0.6) for word in words]
        if self.draw.random() < 0.03:
            words = [words[0]] * len(words)
        return " ".join(words).capitalize() + self.draw.choice("....?!")

    def prose(self, most: int = 6) -> str:
        return " ".join(self.sentence() for _ in range(self.draw.randint(1, most)))

    def wrap(self, kind: str, inner: str) -> str:
        name = self.draw.choice(NAMES[kind])
        attribute = self.draw.choice(["class", "id"])
        plain = kind in TAGS and self.draw.random() < 0.5
        tag = TAGS.get(kind, "section") if plain or self.draw.random() < 0.2 else "div"
        given = "" if plain and self.draw.random() < 0.7 else f' {attribute}="{name}"'
        return f"<{tag}{given}>{inner}</{tag}>"

    def links(self, kind: str) -> str:
        texts = [self.draw.choice([self.draw.choice(PHRASES[kind]), self.sentence(4).rstrip(".?!")]) for _ in range(self.draw.randint(2, 9))]
        return "<ul>" + "".join(f'<li><a href="/x">{text}</a></li>' for text in texts) + "</ul>"

    def around(self, kind: str) -> str:
        """A section that is not main text: its usual wording, links or, at times, plain prose."""
        if kind == "comments":
            said = "".join(f"<{t}>{self.prose(3)}</{t}>" for t in self.draw.choices(["p", "li", "div"], k=self.draw.randint(1, 6)))
            return self.wrap(kind, f"<h3>{self.draw.choice(PHRASES[kind])}</h3>{said}")
        phrase, prose = self.draw.choice(PHRASES[kind]), self.prose(2)
        if kind == "form":
            return self.wrap(kind, f"<label>{phrase}</label><input name=q><p>{prose}</p><button>{self.draw.choice(PHRASES[kind])}</button>")
        shapes = [phrase, prose, f"<p>{phrase}</p>", f"<p>{prose}</p>", f"{phrase} &middot; {prose}", f"<h3>{phrase}</h3>{self.links(kind)}"]
        return self.wrap(kind, self.links(kind) if kind == "nav" or self.draw.random() < 0.3 else self.draw.choice(shapes))

    def main(self, mark: Callable[[str], str]) -> str:
        """Headings, paragraphs, lists, quotes and tables of the article, with foreign sections between."""
        parts = [f"<h1>{mark(self.sentence(12))}</h1>"] if self.draw.random() < 0.85 else []
        for _ in range(self.draw.choice([1, 1, 2, 3, 5, 8, 12, 20])):
            kind = self.draw.random()
            if kind < 0.72:
                end = self.draw.choice(["</p>", "</p>", ""])
                text = mark(self.draw.choice([self.sentence(3), self.prose(1), self.prose(6)]))
                parts.append(f"<p>{text}{end}" if self.draw.random() < 0.9 else f"<p><b>{text}<br>{end}")
            elif kind < 0.8:
                parts.append(f"<h2>{mark(self.sentence(8))}</h2>")
            elif kind < 0.88:
                tag = self.draw.choice(["ul", "ol"])
                parts.append(f"<{tag}>" + "".join(f"<li>{mark(self.sentence())}</li>" for _ in range(self.draw.randint(2, 5))) + f"</{tag}>")
            elif kind < 0.92:
                parts.append(f"<blockquote>{mark(self.prose(3))}</blockquote>")
            elif kind < 0.94:
                parts.append(f"<table><tr><td>{mark(self.sentence(3))}</td><td>{mark(self.sentence(3))}</td></tr></table>")
            else:
                parts.append(self.around(self.draw.choice(["advert", "share", "sidebar", "notice"])))
        inner = "".join(parts)
        shape = self.draw.random()
        if shape < 0.4:
            return f"<article>{inner}</article>"
        if shape < 0.55:
            return f"<main>{inner}</main>"
        if shape < 0.92:
            return f'<div {self.draw.choice(["class", "id"])}="{self.draw.choice(NAMES["main"])}">{inner}</div>'
        return inner

    def page(self, mark: Callable[[str], str]) -> str:
        def some(kinds: list[str]) -> str:
            return "".join(self.around(kind) for kind in kinds if self.draw.random() < 0.45)

        before = some(["notice", "header", "nav", "advert", "form", "sidebar"])
        after = some(["share", "comments", "form", "sidebar", "advert", "nav", "footer", "notice"])
        outer = ("<div id=page>", "</div>") if self.draw.random() < 0.3 else ("", "")
        return f"<html><head><title>{self.sentence(6)}</title></head><body>{outer[0]}{before}{self.main(mark)}{after}{outer[1]}</body></html>"


MARK = "⁣"  # an invisible separator, put before main text while composing


def labelled_page(seed: int) -> tuple[str, list[Block], list[bool]]:
    """The HTML of page number ``seed``, its blocks, and which of them are main text."""
    marked = _Composer(seed).page(lambda text: MARK + text)
    blocks = leaf_blocks(marked)
    labels = [MARK in "".join(block.pieces) for block in blocks]
    for block in blocks:
        block.pieces = [piece.replace(MARK, "") for piece in block.pieces]
    return marked.replace(MARK, ""), blocks, labels
