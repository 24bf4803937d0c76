"""Synthetic pages with known main text, used for training when no labelled pages are available.

Each page surrounds an article of random words with random menus, ads, notices, sidebars, forms and comments. The
page's style determines which semantic hints its markup has: HTML5 elements, descriptive class names, both or neither.
As on real pages, some names are misleading: those on page-level wrappers, section ids and syntax-highlighted code.
"""

from __future__ import annotations

import random

from bourselake.llm.main_text.forest import ATTRIBUTE_WORDS

# Maps each page section to its HTML5 element, if any, and the keyword category for its class names.
_PAGE_SECTIONS = {
    "menu": ("nav", "named_chrome"),
    "sidebar": ("aside", "named_chrome"),
    "footer": ("footer", "named_chrome"),
    "header": ("header", "named_header"),
    "intruder": (None, "named_intruder"),
    "comments": (None, "named_comment"),
    "article": ("article", "named_content"),
    "main": ("main", "named_content"),
    "body": (None, "named_content"),
}


class _PageBuilder:
    """Generates one page and records its article's text blocks in `lines`."""

    def __init__(self, seed: int):
        self.rng, self.lines = random.Random(seed), []
        self.style = self.rng.choice(
            ("elements", "elements", "names", "names", "both", "bare")
        )

    def maybe(self, probability: float, generate, *args) -> str:
        return generate(*args) if self.rng.random() < probability else ""

    def some(self, min_count: int, max_count: int, generate) -> str:
        return "".join(
            generate() for _ in range(self.rng.randint(min_count, max_count))
        )

    def words(self, min_words: int, max_words: int) -> str:
        count = round(min_words * (max_words / min_words) ** self.rng.random())
        return self.rng.randbytes(3 * count).hex(" ", 3)

    def cue(self, probability: float) -> str:
        return self.maybe(
            probability,
            self.rng.choice,
            ("Comments ", "Cookies ", "Sponsored ", "Related "),
        )

    def name(self, *categories: str) -> str:
        return self.rng.choice(ATTRIBUTE_WORDS[self.rng.choice(categories)].split())

    def part(self, section_type: str, inner_html: str, named: bool = False) -> str:
        semantic_tag, category = _PAGE_SECTIONS[section_type]
        use_semantic_tag = (
            semantic_tag
            and self.style in ("elements", "both")
            and self.rng.random() < 0.9
        )
        tag = (
            semantic_tag
            if use_semantic_tag
            else self.rng.choice(("div", "div", "section"))
        )
        use_names = (
            self.style in ("names", "both")
            or self.style == "elements"
            and not use_semantic_tag
        )
        named = named or use_names and self.rng.random() < 0.9
        is_ambiguous = (
            category not in ("named_content", "named_header")
            and self.rng.random() < 0.3
        )
        name = (
            self.name("named_doubtful" if is_ambiguous else category)
            if named
            else "box"
        )
        name = (
            self.maybe(0.15 * named, self.rng.choice, ("post-", "entry-", "main-"))
            + name
        )
        return f'<{tag} {self.rng.choice(("class", "class", "id"))}="{name}">{inner_html}</{tag}>'

    def wrapped(self, inner_html: str) -> str:
        depth = self.rng.choice((0, 0, 0, 1, 1, 2))
        return "<div>" * depth + inner_html + "</div>" * depth

    def remark(self, max_words: int = 60) -> str:
        template = self.rng.choice(("{}", "<p>{}</p>", "<p>{}</p>", "<div>{}</div>"))
        return template.format(self.cue(0.25) + self.words(2, max_words))

    def links(self, max_words: int = 2) -> str:
        list_template, item_template = self.rng.choice(
            (("<ul>{}</ul>", "<li>{}</li>"), ("{}", "{} | "), ("{}", "<p>{}</p>"))
        )
        return list_template.format(
            self.some(
                3,
                8,
                lambda: item_template.format(
                    f'<a href="/">{self.words(1, max_words)}</a>'
                ),
            )
        )

    def caption(self) -> str:
        return "<h{0}>{1}</h{0}>".format(
            self.rng.randint(2, 4), self.cue(0.6) + self.words(1, 4)
        )

    def form(self) -> str:
        fields = f"<label>{self.words(1, 5)}</label><input><button>{self.words(1, 2)}</button>"
        return f"<form>{self.maybe(0.3, self.caption)}{self.maybe(0.5, self.remark)}{fields}</form>"

    def intruder(self, in_article: bool = False) -> str:
        inner_html = self.rng.choice(
            (
                self.remark(),
                self.remark(150),
                self.remark() + "<button>OK</button>",
                self.links(8),
            )
        )
        if in_article and self.rng.random() < 0.4:
            templates = (
                "<aside>{}</aside>",
                "<div hidden>{}</div>",
                "<footer>{}</footer>",
                "<nav>{}</nav>",
                self.form(),
            )
            return self.rng.choice(
                (*templates, f'<p class="ad">{self.words(2, 40)}</p>')
            ).format(inner_html)
        use_plain_div = not in_article and self.rng.random() < 0.25
        return (
            f"<div>{inner_html}</div>"
            if use_plain_div
            else self.part("intruder", inner_html, named=in_article)
        )

    def comments(self, named: bool = False) -> str:
        list_template, item_tag = self.rng.choice(
            (("{}", "div"), ("{}", "div"), ("<ol>{}</ol>", "li"), ("{}", "article"))
        )
        author_template = self.rng.choice(
            ("", "<b>{}</b>", '<div><a href="/">{}</a></div>', "<h4>{}</h4>")
        )
        body_template = self.rng.choice(
            (
                "{}",
                "{}",
                '<div class="content">{}</div>',
                '<div class="comment-body">{}</div>',
            )
        )
        post_template = (
            f"<{item_tag}>{author_template or '<!--{}-->'}{body_template}</{item_tag}>"
        )
        posts = self.some(
            1,
            self.rng.choice((6, 6, 12)),
            lambda: post_template.format(self.words(1, 3), self.remark(150)),
        )
        inner_html = (
            self.maybe(0.6, self.caption)
            + list_template.format(posts)
            + self.maybe(0.3, self.form)
        )
        return (
            self.part("comments", inner_html, named)
            if named or self.rng.random() < 0.8
            else f"<div>{inner_html}</div>"
        )

    def teaser(self) -> str:
        tag = "article" if self.style in ("elements", "both") else "div"
        return f'<{tag}><h3><a href="/">{self.words(3, 9)}</a></h3><p>{self.words(5, 30)}</p></{tag}>'

    def sidebar(self) -> str:
        widgets = self.some(
            1,
            3,
            lambda: self.wrapped(
                self.maybe(0.5, self.caption)
                + self.rng.choice((self.links(8), self.remark(90), self.teaser()))
            ),
        )
        return self.part("sidebar", widgets)

    def line(
        self, tag: str, max_words: int, min_words: int = 1, cue_chance: float = 0.02
    ) -> str:
        text = self.cue(cue_chance) + self.words(min_words, max_words)
        self.lines.append(text)
        inline_templates = (
            "<b>{}</b>",
            '<a href="/">{}</a>',
            '<a class="link" href="/">{}</a>',
            '<span class="mark">{}</span>',
        )
        if self.rng.random() < 0.25 and len(text) > 20:
            text = self.rng.choice(inline_templates).format(text[:13]) + text[13:]
        text += self.maybe(0.02, "<span class=ad>{}</span>".format, self.words(1, 9))
        anchor = self.maybe(
            0.3 * (tag in ("h2", "h3")), lambda: f' id="{self.name(*ATTRIBUTE_WORDS)}"'
        )
        return f"{text}<br><br>" if tag == "br" else f"<{tag}{anchor}>{text}</{tag}>"

    def section(self, max_words: int) -> str:
        tag = self.rng.choice(("section", "section", "div"))
        topic = self.maybe(0.6, self.name, "named_doubtful")
        heading = self.line("h2", 9, cue_chance=0.5 if topic else 0.02)
        return f'<{tag} id="{topic}">{heading}{self.some(1, 4, lambda: self.line("p", max_words))}</{tag}>'

    def code(self) -> str:
        statement = self.words(2, 20)
        highlighted_text = self.words(1, 12)
        self.lines.append(f"{statement} {highlighted_text}")
        return f'<pre><code>{statement} <span class="hl-{self.name(*ATTRIBUTE_WORDS)}">{highlighted_text}</span></code></pre>'

    def passage(self, paragraph_tag: str, max_words: int) -> str:
        generators = (
            lambda: self.line(paragraph_tag, max_words, self.rng.choice((1, 8))),
            lambda: self.line(self.rng.choice(("h2", "h3")), 9),
            lambda: f"<ul>{self.some(2, 5, lambda: self.line('li', 30))}</ul>",
            lambda: self.line(self.rng.choice(("blockquote", "pre")), 60),
            lambda: f"<blockquote>{self.line('p', 60)}</blockquote>",
            lambda: f"<figure><img>{self.line('figcaption', 15)}</figure>",
            lambda: f"<table>{self.some(1, 3, lambda: '<tr>' + self.some(2, 3, lambda: self.line('td', 9)))}</table>",
            lambda: self.section(max_words),
            self.code,
            lambda: self.intruder(in_article=True),
        )
        return self.rng.choices(generators, (40, 5, 2, 2, 1, 1, 1, 5, 2, 6))[0]()

    def article(self) -> str:
        title = self.maybe(0.85, self.line, self.rng.choice(("h1", "h1", "h2")), 12)
        title += self.maybe(0.15, self.line, "p", 6)
        paragraph_tag = self.rng.choices(("p", "div", "br"), (8, 1, 1))[0]
        max_words = self.rng.choice((20, 150, 150, 400))
        text = self.line(paragraph_tag, max_words, 10 if self.style == "bare" else 1)
        min_passages = 3 if self.style == "bare" else 0
        text += self.some(
            min_passages,
            min_passages + self.rng.choice((0, 2, 8, 20)),
            lambda: self.passage(paragraph_tag, max_words),
        )
        if self.rng.random() < 0.15:
            return self.part("main", title + self.part("article", text))
        if self.style in ("elements", "both") and self.rng.random() < 0.25:
            title = f"<header>{title}</header>"
        if self.rng.random() < 0.1:
            continuation = self.some(1, 6, lambda: self.line(paragraph_tag, max_words))
            text = (
                self.part("body", text)
                + self.intruder(in_article=True)
                + self.part("body", continuation)
            )
        text = self.rng.choice((text, text, self.part("body", text)))
        return self.part("article", title + text + self.maybe(0.1, self.comments, True))

    def misleadingly_wrapped(self, inner_html: str) -> str:
        named_wrapper = f'<div class="{self.name("named_chrome", "named_chrome", "named_doubtful")}-layout">{inner_html}</div>'
        return self.rng.choices(
            (inner_html, named_wrapper, f"<form>{inner_html}</form>"), (16, 2, 1)
        )[0]

    def page(self) -> str:
        if self.rng.random() < 0.06:
            title = self.maybe(0.3, self.line, "h1", 9)
            text = self.some(
                1,
                self.rng.choice((1, 5)),
                lambda: self.line(self.rng.choice(("p", "div")), 80),
            )
            return self.wrapped(
                self.lines[0]
                if len(self.lines) == 1 and self.rng.random() < 0.5
                else title + text
            )
        logo = self.rng.choice(
            ("<h1>{}</h1>", '<a href="/">{}</a>', "<p>{}</p>", "", "")
        ).format(self.words(1, 9))
        menu = self.part("menu", self.links())
        header = self.rng.choice(
            (
                menu,
                self.part("header", logo + menu),
                self.part("header", logo) + menu,
                "",
            )
        )
        article = self.maybe(1 if self.style == "bare" else 0.96, self.article)
        # Without a heading, a wrapped article is indistinguishable from the boilerplate its wrapper's name suggests.
        has_heading = "<h1" in article or "<h2" in article
        columns = [
            self.wrapped(article)
            + self.maybe(0.3, self.intruder)
            + self.maybe(0.45, self.comments)
        ]
        columns[0] = self.rng.choice(
            (columns[0], self.wrapped(columns[0]), self.part("main", columns[0]))
        )
        columns.insert(self.rng.randint(0, 1), self.maybe(0.55, self.sidebar))
        content = self.wrapped("".join(columns))
        if self.style in ("names", "bare") and self.rng.random() < 0.2:
            content = f"<table><tr><td>{'<td>'.join(columns)}</table>"
        elif has_heading:
            content = self.misleadingly_wrapped(content)
        footer = self.maybe(
            0.9, self.part, "footer", self.maybe(0.4, self.links) + self.remark()
        )
        footer += self.maybe(0.15, self.intruder)
        page_html = (
            self.maybe(0.3, self.intruder)
            + header
            + self.maybe(0.4, self.intruder)
            + content
            + footer
        )
        return self.wrapped(
            self.misleadingly_wrapped(page_html) if has_heading else page_html
        )


def made_up_page(seed: int) -> tuple[str, str]:
    """Generate a synthetic page and return its HTML and main text."""
    builder = _PageBuilder(seed)
    return builder.page(), "\n".join(builder.lines)
