"""Made-up web pages in many layouts, as lessons for telling articles from the
rest.  Elements marked ``data-article`` hold article text; those marked
``data-other`` inside them don't."""

from __future__ import annotations

import random

#: Names that sites give the parts of a page, in their class and id attributes.
ARTICLE = "article post entry story content post-content entry-content article-body story-body post-body main-content text blog-post single-post news-text body-copy prose page-content".split()
WRAPPERS = "wrapper container row col page site inner outer layout grid section box block wrap group".split()
OTHERS = {
    "menu": ("nav", "nav menu navbar main-menu navigation site-nav top-menu breadcrumb breadcrumbs pagination toc".split()),
    "header": ("header", "header site-header masthead top topbar branding page-header logo".split()),
    "footer": ("footer", "footer site-footer bottom colophon copyright legal page-footer imprint".split()),
    "sidebar": ("aside", "sidebar side widget widget-area rail secondary aside right-column related related-posts recommended popular more-stories".split()),
    "notice": ("div", "notice cookie cookie-banner cookie-notice consent gdpr alert banner message popup modal overlay paywall warning".split()),
    "advert": ("div", "ad ads advert advertisement adbox ad-slot sponsor sponsored promo promotion banner-ad teaser".split()),
    "form": ("form", "form newsletter subscribe signup login search search-form contact-form".split()),
    "share": ("div", "share social share-buttons social-links sharing follow tags tag-list".split()),
    "comments": ("section", "comments comment-list comment-section discussion replies responses reader-comments disqus reviews".split()),
}


class Writer:
    def __init__(self, seed: int):
        self.draw = random.Random(seed)

    def words(self, n: int) -> str:
        draw, out = self.draw, []
        for _ in range(n):
            word = "".join(draw.choices("etaoinshrdlucmfwyp", k=draw.randint(1, 10)))
            out.append(word.capitalize() if not out or out[-1][-1] == "." else word)
            out[-1] += draw.choices(["", ",", "."], [12, 1, 1])[0]
        return " ".join(out) + draw.choice([".", ".", ".", "", "!", "?"])

    def some(self, *parts) -> str:
        """Each part with the given chance, in order."""
        return "".join(make() for chance, make in parts if self.draw.random() < chance)

    def link(self, n: int) -> str:
        return f'<a href="/{self.draw.randint(1, 999)}">{self.words(n)}</a>'

    def links(self) -> str:
        items = [self.link(self.draw.randint(1, 6)) for _ in range(self.draw.randint(2, 12))]
        if self.draw.random() < 0.7:
            return f"<ul>{''.join(f'<li>{i}</li>' for i in items)}</ul>"
        return self.draw.choice([" | ", " ", "<br>"]).join(items)

    def sentence(self) -> str:
        return f"<p>{self.words(self.draw.randint(2, 25))}</p>" if self.draw.random() < 0.6 else self.words(self.draw.randint(1, 20))

    def fields(self) -> str:
        return f"<label>{self.words(2)}</label><input name=q><button>{self.words(1)}</button>" + self.some((0.3, self.sentence))

    def comments(self) -> str:
        kind = self.draw.choice(["div", "li", "article"])
        one = lambda: f'<{kind} class="{self.draw.choice(["comment", "reply", "review", "comment-body"])}"><b>{self.words(1)}</b><p>{self.words(self.draw.randint(3, 80))}</p></{kind}>'
        return f"<h3>{self.words(2)}</h3>" + "".join(one() for _ in range(self.draw.randint(1, 8)))

    def other(self, role: str, mark: str = "") -> str:
        """A part that isn't article text, as an element of its own or a named ``div``."""
        tag, names = OTHERS[role]
        inside = {"menu": self.links, "share": self.links, "form": self.fields, "comments": self.comments}.get(role)
        inside = inside() if inside else self.some((0.7, self.sentence), (0.5, self.links), (0.3, self.sentence)) or self.words(4)
        if role == "header":
            inside = self.some((0.5, lambda: f"<h1>{self.words(2)}</h1>")) + inside
        named = self.draw.random() < 0.75 or tag == "div"
        tag = tag if self.draw.random() < 0.6 else "div"
        name = f' {self.draw.choice(["class", "class", "id"])}="{self.draw.choice(names)}"' if named or tag == "div" else ""
        return f"<{tag}{name}{mark}>{inside}</{tag}>"

    def paragraph(self) -> str:
        draw = self.draw
        text = self.words(draw.choice([1, 3, 8, 20, 40, 80, 150]))
        if draw.random() < 0.15:
            text += f" {self.link(2)} {self.words(5)}"
        if draw.random() < 0.1:
            return f"<ul>{''.join(f'<li>{self.words(draw.randint(2, 20))}</li>' for _ in range(draw.randint(2, 6)))}</ul>"
        tag = draw.choices(["p", "h2", "blockquote", "pre", "div", "figcaption"], [20, 2, 1, 1, 1, 1])[0]
        return f"<{tag}>{text}</{tag}>"

    def article(self) -> str:
        draw = self.draw
        title = f"<h1>{self.words(draw.randint(2, 10))}</h1>"
        parts = [draw.choice([title, title, f"<header>{title}</header>", ""])] + [self.paragraph() for _ in range(draw.choice([1, 2, 4, 8, 16]))]
        for role in draw.sample(["advert", "share", "sidebar", "notice", "form", "comments"], draw.choice([0, 0, 1, 2])):
            parts.insert(len(parts) if role == "comments" else draw.randint(1, len(parts)), self.other(role, " data-other"))
        tag, name = draw.choice([("article", ""), ("article", "post"), ("main", ""), *[(t, draw.choice(ARTICLE)) for t in ("div", "div", "div", "section")]])
        return f'<{tag}{f" class={name}" if name else ""} data-article>{"".join(parts)}</{tag}>'

    def page(self) -> str:
        top = self.some(*[(0.5, lambda role=role: self.other(role)) for role in ("notice", "header", "menu", "advert", "form")])
        end = self.some(*[(0.4, lambda role=role: self.other(role)) for role in ("share", "sidebar", "comments", "form", "menu")], (0.7, lambda: self.other("footer")))
        body = self.some((0.2, lambda: self.other("sidebar"))) + self.article()
        for _ in range(self.draw.choice([0, 0, 1, 2, 3])):
            inside = self.draw.random() < 0.3
            body = f'<div class="{self.draw.choice(WRAPPERS)}">{body}{end if inside else ""}</div>'
            end = "" if inside else end
        return f"<html><head><title>{self.words(4)}</title></head><body>{top}{body}{end}</body></html>"


def lessons(pages: int, seed: int = 0) -> list[str]:
    """The same pages for the same numbers."""
    writer = Writer(seed)
    return [writer.page() for _ in range(pages)]
