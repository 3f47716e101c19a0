"""Generate synthetic pages in common site layouts, with ground-truth main text.

The model uses only markup and text length, so placeholder text trains it as well as real prose.
"""

import random
import string

# Semantic tag and common class names for each type of page section.
_SECTION_MARKUP = {
    "menu": ("nav", "menu main-nav navbar breadcrumbs top-links pagination"),
    "header": ("header", "header site-header masthead top branding"),
    "footer": ("footer", "footer site-footer bottom colophon copyright"),
    "side": ("aside", "sidebar widget related right-col popular more"),
    "share": ("div", "share social tags post-tools"),
    "notice": ("div", "cookie-notice consent alert popup disclaimer"),
    "advert": ("div", "ad advert sponsored promo ad-slot banner"),
    "form": ("form", "newsletter subscribe search login"),
    "comments": ("section", "comments comment-list discussion responses thread"),
    "comment": ("article", "comment comment-body reply item"),
    "credit": ("div", "byline author post-meta"),
    "teaser": ("article", "teaser card item"),
    "main": ("main", "main content primary col-left"),
    "article": ("article", "article post story entry content"),
    "headline": ("header", "entry-header post-title headline"),
    "body": ("section", "article-body entry-content text prose inner"),
    "wrapper": (
        "div",
        "page wrapper container row layout has-sidebar with-ads comments-open",
    ),
}


class SyntheticPageBuilder:
    """Builds one random page whose sections use semantic tags, class names or neither."""

    def __init__(self, rng: random.Random) -> None:
        self._draws = rng
        self._styles = rng.choice(
            [
                ["tags"],
                ["names"],
                ["bare"],
                ["tags", "names"],
                ["tags", "names", "bare"],
            ]
        )
        self._paragraph_tag = rng.choice(["p"] * 6 + ["div", "div", "br"])
        self._main_blocks: list[str] = []

    def page(self) -> tuple[str, list[str]]:
        """Return the page's HTML and its main text blocks."""
        top = self._some(self._notice, self._header, self._menu, self._advert)
        column = self._some(self._menu, self._advert, chance=0.2) + self._article()
        column += self._some(
            self._share, self._side, self._advert, self._form, chance=0.2
        )
        column += self._some(self._comments)
        columns = [self._sometimes_in("main", column), self._some(self._side)]
        self._draws.shuffle(columns)
        bottom = self._some(self._advert, self._form, self._notice, chance=0.2)
        bottom += self._some(self._footer, chance=0.8)
        if self._chance(0.1):
            rows = (
                [top],
                columns,
                [bottom if self._chance(0.5) else self._filler(2, 12)],
            )
            body = (
                "<table>"
                + "".join("<tr><td>" + "<td>".join(row) for row in rows)
                + "</table>"
            )
        else:
            middle = self._sometimes_in("wrapper", "".join(columns))
            body = self._sometimes_in("wrapper", top + middle + bottom)
        return f"<form>{body}</form>" if self._chance(0.04) else body, self._main_blocks

    def _article(self) -> str:
        tag = self._draws.choice(["h1"] * 6 + ["h2", None])
        headline = f"<{tag}>{self._main_text(2, 12)}</{tag}>" if tag else ""
        if tag and "bare" not in self._styles and self._chance(0.3):
            headline += self._part("credit", self._filler(2, 7))
        sections = []
        for _ in range(self._draws.choice([1, 1, 1, 2, 3])):
            fragments = [f"<h2>{self._main_text(1, 8)}</h2>"] if sections else []
            fragments.append(self._paragraph(1 if tag else 40))
            for _ in range(self._draws.choice([0, 1, 2, 4, 7])):
                fragments += [
                    self._insert() if self._chance(0.15) else "",
                    self._passage(),
                ]
            sections.append("".join(fragments))
        if len(sections) > 1 and self._chance(0.6):
            tag = self._draws.choice(["section", "div"])
            sections = [f"<{tag}>{section}</{tag}>" for section in sections]
        body = self._some(self._insert, chance=0.3).join(sections)
        content = self._sometimes_in("headline", headline, 0.3)
        content += self._sometimes_in("body", body, 0.4)
        content += self._some(self._share, self._insert, chance=0.15)
        if "bare" not in self._styles:
            content += self._some(self._footer, self._comments, chance=0.1)
        return self._sometimes_in("article", content, 0.9)

    def _paragraph(self, min_words: int = 1) -> str:
        text = self._main_text(min_words, self._draws.choice([40, 80, 150]))
        words = text.split()
        if len(words) > 3 and self._chance(0.2):
            end = self._draws.randint(2, min(len(words) - 1, 7))
            text = " ".join(
                [words[0], self._link(" ".join(words[1:end])), *words[end:]]
            )
        if self._paragraph_tag == "br":
            return f"{text}<br>"
        class_attr = f' class="{self._word()}"' if self._chance(0.05) else ""
        return f"<{self._paragraph_tag}{class_attr}>{text}</{self._paragraph_tag}>"

    def _passage(self) -> str:
        other_tags = ["ul", "ol", "table", "figure", "blockquote", "pre", "h3"]
        tag = self._draws.choice(["p"] * 10 + other_tags)
        if tag == "p":
            return self._paragraph()
        if tag in ("ul", "ol"):
            inner_html = self._several(
                lambda: f"<li>{self._main_text(1, 18)}</li>", 2, 4
            )
        elif tag == "table":
            inner_html = self._several(self._table_row, 1, 3)
        elif tag == "figure":
            inner_html = f"<img><figcaption>{self._main_text(3, 15)}</figcaption>"
        elif tag == "blockquote" and self._chance(0.5):
            inner_html = f"<p>{self._main_text(3, 40)}</p>"
        else:
            inner_html = self._main_text(1, 8 if tag == "h3" else 40)
        return f"<{tag}>{inner_html}</{tag}>"

    def _table_row(self) -> str:
        return (
            f"<tr><td>{self._main_text(1, 4)}</td><td>{self._main_text(1, 8)}</td></tr>"
        )

    def _insert(self) -> str:
        """Generate in-article boilerplate. Without markup hints, links are the only signal."""
        if "bare" in self._styles:
            return self._share()
        builders = [self._advert, self._side, self._form, self._notice, self._menu]
        return self._draws.choice(builders)()

    def _header(self) -> str:
        tag = self._draws.choice(["h1", "div", "div"])
        site_name = self._filler(1, 3)
        brand = f"<{tag}>{self._link(site_name) if self._chance(0.5) else site_name}</{tag}>"
        return self._part(
            "header", brand + self._some(lambda: self._text(3, 14), self._menu)
        )

    def _menu(self) -> str:
        return self._part("menu", self._links(2))

    def _share(self) -> str:
        return self._part(
            "share", self._some(lambda: self._filler(1, 2) + " ") + self._links(6)
        )

    def _notice(self) -> str:
        return self._part(
            "notice", self._text(6, 45) + self._some(lambda: self._link("ok"))
        )

    def _advert(self) -> str:
        text = self._text(1, 40)
        return self._part("advert", self._link(text) if self._chance(0.3) else text)

    def _form(self) -> str:
        return self._part(
            "form", self._some(self._heading) + self._text(2, 25) + "<input>"
        )

    def _side(self) -> str:
        def build_teaser() -> str:
            headline = self._link(self._filler(3, 9))
            return self._part("teaser", f"<h3>{headline}</h3>{self._text(8, 30)}")

        variants = [
            self._links(8),
            self._text(10, 70),
            self._several(build_teaser, 1, 3),
        ]
        return self._part(
            "side", self._some(self._heading) + self._draws.choice(variants)
        )

    def _comments(self) -> str:
        has_authors = self._chance(0.7)
        is_wrapped = has_authors or self._chance(0.5)
        open_tag, close_tag = self._tags("comment") if is_wrapped else ("<p>", "")

        def build_comment() -> str:
            author = f"<div>{self._filler(1, 4)}</div>" if has_authors else ""
            return (
                open_tag
                + author
                + self._text(3, self._draws.choice([30, 160]))
                + close_tag
            )

        return self._part(
            "comments", self._some(self._heading) + self._several(build_comment, 1, 5)
        )

    def _footer(self) -> str:
        if "bare" in self._styles and self._chance(0.2):
            return f"<p>{self._filler(3, 15)}</p>"
        return self._part(
            "footer", self._text(3, 40) + self._some(lambda: self._links(2))
        )

    def _heading(self) -> str:
        tag = self._draws.choice(["h2", "h3", "h4"])
        return f"<{tag}>{self._filler(1, 3)}</{tag}>"

    def _links(self, max_words: int) -> str:
        links = [
            self._link(self._filler(1, max_words))
            for _ in range(self._draws.randint(1, 5))
        ]
        if self._chance(0.5):
            return " | ".join(links)
        return "<ul>" + "".join(f"<li>{link}</li>" for link in links) + "</ul>"

    def _link(self, text: str) -> str:
        return f'<a href="/">{text}</a>'

    def _part(self, kind: str, inner_html: str) -> str:
        return inner_html.join(self._tags(kind))

    def _tags(self, kind: str) -> tuple[str, str]:
        (tag, class_names), style = _SECTION_MARKUP[kind], self._draws.choice(
            self._styles
        )
        tag = tag if style == "tags" else "div"
        class_name = self._draws.choice(class_names.split())
        if style == "bare" or tag not in ("div", "section") and self._chance(0.5):
            class_name = self._word() if self._chance(0.6) else ""
        return f'<{tag} class="{class_name}">', f"</{tag}>"

    def _sometimes_in(self, kind: str, inner_html: str, chance: float = 0.5) -> str:
        return self._part(kind, inner_html) if self._chance(chance) else inner_html

    def _some(self, *builders, chance: float = 0.5) -> str:
        return "".join(builder() for builder in builders if self._chance(chance))

    def _several(self, builder, min_count: int, max_count: int) -> str:
        return "".join(
            builder() for _ in range(self._draws.randint(min_count, max_count))
        )

    def _text(self, min_words: int, max_words: int) -> str:
        text = self._filler(min_words, max_words)
        return f"<p>{text}</p>" if self._chance(0.6) else text

    def _main_text(self, min_words: int, max_words: int) -> str:
        self._main_blocks.append(self._filler(min_words, max_words))
        return self._main_blocks[-1]

    def _filler(self, min_words: int, max_words: int) -> str:
        """Generate filler, favouring short lengths. A random first word keeps texts distinct."""
        length = round(
            min_words * (max_words / min_words) ** self._draws.random() ** 0.6
        )
        return self._word() + " lorem" * (length - 1)

    def _word(self) -> str:
        return "".join(self._draws.choices(string.ascii_lowercase, k=6))

    def _chance(self, probability: float) -> bool:
        return self._draws.random() < probability
