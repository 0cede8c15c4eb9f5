"""Synthetic labelled pages in common layouts, for training an extractor without annotated data.

The text is placeholder content. Only properties that affect the features vary: how sections are
marked up (semantic tags, class names or neither), their nesting and order, and their length.
"""

from __future__ import annotations

from random import Random

from tillroll.llm.dom import LABEL_ATTRIBUTE

# Maps each page section to its semantic tag, followed by common class names.
_CLASS_NAMES = {
    "article": (
        "article",
        "post",
        "entry-content",
        "story",
        "articleBody",
        "content",
        "main",
    ),
    "column": ("main", "main", "site-content", "primary", "col"),
    "header": ("header", "header", "site-header", "masthead", "main-header"),
    "menu": ("nav", "nav", "main-menu", "breadcrumbs", "post-navigation"),
    "sidebar": ("aside", "sidebar", "related-content", "widget", "related-post"),
    "footer": ("footer", "footer", "site-footer", "copyright", "entry-footer"),
    "advert": ("aside", "ad", "ad-banner", "sponsored-content", "promo"),
    "notice": ("dialog", "cookie-notice", "consent", "share", "alert"),
    "form": ("form", "newsletter", "search", "subscribe-box"),
}
# Pairs of (comment list class, comment item class).
_COMMENT_CLASS_NAMES = [("comments", "comment"), ("replies", ""), ("", "comment")]
_GENERIC_CLASS_NAMES = ("", "", "row", "box", "wrap", "inner", "container")


def generate_labelled_pages(count: int, seed: int = 0) -> list[str]:
    """Generate pages with the main text marked by `LABEL_ATTRIBUTE`. Deterministic per seed."""
    rng = Random(seed)
    return [_PageGenerator(rng).page() for _ in range(count)]


def _render_element(
    tag: str, inner_html: str, class_name: str = "", is_main: bool | None = None
) -> str:
    label_attr = "" if is_main is None else f' {LABEL_ATTRIBUTE}="{is_main:d}"'
    return f'<{tag} class="{class_name}"{label_attr}>{inner_html}</{tag}>'


class _PageGenerator:
    def __init__(self, rng: Random):
        self.random = rng
        self.naming = rng.choice(
            ["tags", "tags", "classes", "classes", "mixed", "none"]
        )
        # Probability that a section outside the article gets a generic tag and class name.
        self.obscurity = rng.choice([0, 0.3, 0.7])
        # Probability that an article without semantic markup has no block element of its own.
        self.bareness = 0.4 if self.naming == "mixed" else 0.1
        self.paragraph_tag = rng.choice(["p"] * 6 + ["div", "br"])

    def maybe(self, probability: float, render) -> str:
        return render() if self.random.random() < probability else ""

    def several(self, min_count: int, max_count: int, render) -> str:
        return "".join(render() for _ in range(self.skewed(min_count, max_count)))

    def skewed(self, low: int, high: int) -> int:
        return round(low * (high / low) ** self.random.random())

    def words(self, min_words: int = 1, max_words: int = 4) -> str:
        return " ".join(
            "x" * self.random.randint(2, 9)
            for _ in range(self.skewed(min_words, max_words))
        )

    def prose(self, max_sentences: int = 12) -> str:
        terminator = self.random.choice([". "] * 8 + [", ", " "])
        return self.several(1, max_sentences, lambda: self.words(2, 30) + terminator)

    def link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self.words(1, max_words)}</a> '

    def links(self, max_words: int = 3) -> str:
        if self.random.random() < 0.3:
            return self.several(2, 9, lambda: self.link(max_words) + "| ")
        return _render_element(
            "ul",
            self.several(1, 9, lambda: _render_element("li", self.link(max_words))),
        )

    def heading(self) -> str:
        return _render_element(self.random.choice(["h2", "h3"]), self.words(1, 8))

    def blurb(self, max_sentences: int = 3) -> str:
        text = self.prose(max_sentences) + self.maybe(0.4, self.link)
        return _render_element("p", text) if self.random.random() < 0.5 else text

    def wrap(
        self,
        inner_html: str,
        probability: float = 0.25,
        class_names: tuple[str, ...] = _GENERIC_CLASS_NAMES,
    ) -> str:
        while self.random.random() < probability:
            inner_html = _render_element(
                "div", inner_html, self.random.choice(class_names)
            )
        return inner_html

    def part(self, kind: str, inner_html: str) -> str:
        tag, *class_names = _CLASS_NAMES[kind]
        naming = self.naming
        contains_main_text = kind in ("article", "column")
        if naming == "mixed":
            naming = (
                "none"
                if contains_main_text
                else self.random.choice(["tags", "classes"])
            )
        elif not contains_main_text and self.random.random() < self.obscurity:
            naming = "none"
        is_main = None if kind == "column" else kind == "article"
        if (
            kind == "article"
            and naming == "none"
            and self.random.random() < self.bareness
        ):
            return _render_element("span", inner_html, is_main=True)
        inner_html = self.wrap(
            inner_html, 0.2, _GENERIC_CLASS_NAMES + ("content",) * (naming != "none")
        )
        if naming == "tags" and (
            kind not in ("advert", "notice") or self.random.random() < 0.2
        ):
            return _render_element(
                tag, inner_html, self.random.choice(["", "", *class_names[:1]]), is_main
            )
        class_name = self.random.choice(
            _GENERIC_CLASS_NAMES if naming == "none" else class_names
        )
        return _render_element(
            self.random.choice(["div"] * 5 + ["section"]),
            inner_html,
            class_name,
            is_main,
        )

    def menu(self) -> str:
        return self.part("menu", self.links())

    def header(self) -> str:
        linked_title = _render_element(
            self.random.choice(["h1", "div", "div"]), self.link()
        )
        site_name = (
            self.words()
            if self.naming == "none"
            else _render_element("h1", self.words())
        )
        brand = self.random.choice([linked_title, linked_title, site_name])
        return self.part(
            "header", brand + self.maybe(0.4, self.blurb) + self.maybe(0.6, self.menu)
        )

    def advert(self) -> str:
        return self.part("advert", self.blurb(6))

    def notice(self) -> str:
        return self.part("notice", self.blurb(5) + self.maybe(0.4, self.links))

    def form(self) -> str:
        fields = self.several(
            1, 3, lambda: _render_element("label", self.words()) + "<input>"
        )
        intro = self.maybe(0.4, self.heading) + self.maybe(0.6, self.blurb)
        return self.part("form", intro + fields)

    def teaser(self) -> str:
        tag = (
            "article" if self.naming == "tags" and self.random.random() < 0.5 else "div"
        )
        return _render_element(tag, _render_element("h3", self.link(9)) + self.blurb())

    def sidebar(self) -> str:
        def render_widget() -> str:
            renderers = [lambda: self.links(9), lambda: self.blurb(8), self.teaser]
            return self.wrap(
                self.maybe(0.6, self.heading) + self.random.choice(renderers)(), 0.4
            )

        return self.part("sidebar", self.several(1, 4, render_widget))

    def footer(self) -> str:
        # Many footers are only a few words, such as a copyright line.
        text = (
            self.words(1, 6)
            if self.random.random() < 0.4
            else self.several(1, 2, self.blurb)
        )
        return self.part("footer", self.maybe(0.4, self.links) + text)

    def comments(self) -> str:
        is_semantic = self.naming != "none" and self.random.random() >= self.obscurity
        tag = self.random.choice(
            ["div", "div", "li", "article" if is_semantic else "div"]
        )
        list_class, item_class = self.random.choice(_COMMENT_CLASS_NAMES)
        has_authors = self.random.random() < 0.6
        max_sentences = 5 if self.naming == "none" else 12

        def render_comment() -> str:
            author = (
                _render_element("div", self.link() + self.words())
                if has_authors
                else ""
            )
            text = self.several(
                1, 2, lambda: _render_element("p", self.prose(max_sentences))
            )
            body = self.wrap(
                text, 0.3, ("comment-body", "text", "") if is_semantic else ("",)
            )
            return (
                _render_element(tag, author + body, item_class * is_semantic)
                if item_class
                else author + body
            )

        comments_html = self.several(1, 8, render_comment)
        comments_html = self.maybe(0.6, self.heading) + (
            _render_element("ol", comments_html) if tag == "li" else comments_html
        )
        return _render_element(
            self.random.choice(["div", "section"]),
            comments_html,
            list_class * is_semantic,
            False,
        )

    def paragraph(self) -> str:
        text = self.words(1, 6) if self.random.random() < 0.12 else self.prose()
        if self.random.random() < 0.2:
            text += self.several(1, 4, lambda: self.link(6) + self.words(2, 20))
        tag = self.paragraph_tag
        return f"{text}<br><br>" if tag == "br" else _render_element(tag, text)

    def table(self) -> str:
        cells = self.several(2, 4, lambda: _render_element("td", self.words(1, 12)))
        return _render_element(
            "table", self.several(1, 4, lambda: _render_element("tr", cells))
        )

    def passage(self) -> str:
        block_renderers = [
            self.heading,
            self.table,
            lambda: _render_element(
                "ul",
                self.several(2, 6, lambda: _render_element("li", self.words(1, 30))),
            ),
            lambda: _render_element("blockquote", self.paragraph()),
            lambda: _render_element(
                "figure", _render_element("figcaption", self.words(2, 20))
            ),
            lambda: _render_element(
                "section", self.heading() + self.several(1, 4, self.paragraph)
            ),
            lambda: _render_element("div", self.several(1, 4, self.paragraph)),
        ]
        boilerplate_renderers = [self.menu]
        if self.naming != "none":
            boilerplate_renderers += [
                self.advert,
                self.advert,
                self.notice,
                self.form,
                self.sidebar,
            ]
        render = (
            self.random.choice(block_renderers)
            if self.random.random() < 0.22
            else self.paragraph
        )
        return render() + self.maybe(0.05, self.random.choice(boilerplate_renderers))

    def article(self) -> str:
        is_semantic = self.naming != "none"
        title = self.maybe(0.85, lambda: _render_element("h1", self.words(1, 14)))
        if is_semantic and title and self.random.random() < 0.2:
            title = _render_element(
                "header", title, "entry-header" * (self.naming == "classes")
            )
        # Inside the article, a section with generic markup is indistinguishable from a paragraph.
        saved_obscurity, self.obscurity = self.obscurity, 0
        body = self.several(1 if title else 3, 30, self.passage)
        body = self.wrap(
            body, 0.25, ("", "entry-content") if is_semantic else _GENERIC_CLASS_NAMES
        )
        trailing_html = self.maybe(0.15 * is_semantic, self.footer) + self.maybe(
            0.1 * is_semantic, self.comments
        )
        self.obscurity = saved_obscurity
        return self.part("article", title + body + trailing_html)

    def page(self) -> str:
        main_column = self.maybe(0.2, self.menu) + self.maybe(0.3, self.advert)
        main_column += self.maybe(0.96, self.article) + self.maybe(0.4, self.comments)
        main_column += self.maybe(0.15, self.form) + self.maybe(0.15, self.sidebar)
        if self.random.random() < 0.4:
            main_column = self.part("column", main_column)
        columns = [
            self.maybe(0.2, self.sidebar),
            main_column,
            self.maybe(0.4, self.sidebar),
        ]
        if self.random.random() < 0.1:
            cells = "".join(_render_element("td", column) for column in columns)
            last_row = self.maybe(
                0.5, lambda: _render_element("tr", _render_element("td", self.blurb(1)))
            )
            columns = [
                _render_element("table", _render_element("tr", cells) + last_row)
            ]
        # A class name or form that wraps the whole page carries no signal about the text inside it.
        misleading_classes = ("has-sidebar", "form") * (
            self.naming in ("tags", "classes")
        )
        top = self.maybe(0.25, self.notice) + self.maybe(0.6, self.header)
        top += self.maybe(0.6, self.menu)
        bottom = self.maybe(0.85, self.footer) + self.maybe(0.15, self.notice)
        middle = self.wrap(
            "".join(columns), 0.3, _GENERIC_CLASS_NAMES + misleading_classes
        )
        return self.wrap(
            top + middle + bottom, 0.25, _GENERIC_CLASS_NAMES + misleading_classes
        )
