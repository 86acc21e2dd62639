"""Synthetic HTML pages with labelled main content, for training the extractor when hand-labelled data is unavailable.

Pages follow common news, blog and documentation layouts in one of three markup styles: semantic elements,
descriptive class names, or neither. The text is filler because the model only uses structural features.
"""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from kinfold.llm.dom import LABEL_ATTRIBUTE, TOKEN_GROUPS
from kinfold.session import register_pickle_by_value

MAIN = f' {LABEL_ATTRIBUTE}="yes"'
NOISE = f' {LABEL_ATTRIBUTE}="no"'
NEUTRAL_CLASSES = (
    "box",
    "row",
    "col",
    "inner",
    "wrap",
    "panel",
    "block",
    "x1",
    "clearfix",
)
WRAPPER_CLASSES = (
    "page",
    "container",
    "has-sidebar",
    "site-content",
    "with-header",
    "main",
    "layout",
    "no-ads",
)
SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
}


def generate_synthetic_pages(spark: SparkSession, num_pages: int) -> DataFrame:
    """Deterministically generate `num_pages` pages in an `html` column."""

    def render_pages(seeds: pa.Array) -> pa.Array:
        return pa.array(
            [RandomPageBuilder(seed).page() for seed in seeds.to_pylist()], pa.string()
        )

    register_pickle_by_value()
    return spark.range(num_pages).select(
        arrow_udf(render_pages, "STRING")("id").alias("html")
    )


class RandomPageBuilder:
    """Build a random HTML page from a seed, with one method to render each page component."""

    def __init__(self, seed: int):
        self.draws = random.Random(seed)
        self.style = self.draws.choices(["semantic", "named", "plain"], [5, 4, 1])[0]

    def page(self) -> str:
        columns = [self.story(), self.maybe(0.5, self.sidebar)]
        self.draws.shuffle(columns)
        middle = "".join(columns)
        if self.style != "semantic" and self.chance(0.15):
            middle = (
                "<table><tr>"
                + "".join(f"<td>{column}</td>" for column in columns)
                + "</tr></table>"
            )
        top = self.some(
            (0.3, self.notice),
            (0.6, self.masthead),
            (0.7, self.menu),
            (0.4, self.advert),
        )
        bottom = self.some(
            (0.2, self.advert), (0.2, self.form), (0.2, self.notice)
        ) + self.maybe(0.9, self.footer)
        body = self.wrapped(top + self.wrapped(middle) + bottom)
        if self.chance(0.04):
            body = f"<form>{body}</form>"
        if self.chance(0.08):
            return f"<body{MAIN}>{self.maybe(0.5, self.headline)}{self.paragraphs()}</body>"
        return f'<html><body class="{self.draws.choice(WRAPPER_CLASSES) * self.chance(0.3)}">{body}</body></html>'

    def story(self) -> str:
        header = self.maybe(0.9, self.headline)
        body = self.paragraphs()
        if self.style != "plain" and self.chance(0.3):
            header += self.part("furniture", self.words(2, 8))
        if self.style == "semantic" and self.chance(0.2):
            header = f"<header>{header}</header>"
        if self.chance(0.4):
            body = f"<div{self.names('content')}{MAIN}>{body}</div>"
        suffix = self.some((0.4, self.comments), (0.3, self.related), (0.15, self.form))
        if self.style != "plain" and self.chance(0.35):
            body = body + self.maybe(0.3, self.footer) + suffix
            suffix = ""
        prefix, header = (header, "") if self.chance(0.1) else ("", header)
        tag = (
            self.draws.choice(["article", "article", "article", "main"])
            if self.style == "semantic"
            else "div"
        )
        attrs = self.names("content") if tag == "div" or self.chance(0.3) else ""
        article = f"{prefix}<{tag}{attrs}{MAIN}>{header}{body}</{tag}>{suffix}"
        return (
            f"<main>{article}</main>"
            if tag == "article" and self.chance(0.4)
            else self.wrapped(article)
        )

    def headline(self) -> str:
        title = self.words(1, 12)
        return (
            f"<h1{MAIN}><a href=#>{title}</a></h1>"
            if self.chance(0.1)
            else f"<h1{MAIN}>{title}</h1>"
        )

    def paragraphs(self) -> str:
        templates = [
            "<p>{}</p>",
            "<div>{}</div>",
            "{}<br><br>",
            "<section><p>{}</p></section>",
        ]
        template = self.draws.choices(templates, [12, 1, 1, 1])[0]
        max_words = self.draws.choice([6, 30, 120, 120, 400])
        blocks = []
        for _ in range(self.draws.choice([1, 1, 2, 3, 5, 8, 14, 30])):
            blocks.append(template.format(self.sentence(max_words)))
            blocks.append(self.maybe(0.2, self.rich_block))
            if self.style != "plain":
                blocks.append(
                    self.some(
                        (0.06, self.advert),
                        (0.03, self.related),
                        (0.02, self.notice),
                        (0.02, self.form),
                    )
                )
        return "".join(blocks)

    def sentence(self, max_words: int) -> str:
        inline_template = self.draws.choices(
            [
                "",
                "<a href=#>{}</a>",
                "<b>{}</b>",
                '<span class="text">{}</span>',
                '<a class="author">{}</a>',
            ],
            [20, 4, 2, 1, 1],
        )[0]
        suffix = (
            f" {inline_template.format(self.words(1, 5))} {self.words(1, 12)}"
            if inline_template
            else ""
        )
        advert = f' <span{self.names("advert")}{NOISE}>{self.words(1, 8)}</span>'
        return (
            self.words(1, max_words)
            + suffix
            + advert * (self.style != "plain" and self.chance(0.02))
        )

    def rich_block(self) -> str:
        return self.draws.choice(
            [
                f"<h2>{self.words(1, 8)}</h2>",
                f"<h3>{self.words(1, 8)}</h3>",
                f"<ul>{self.repeated(2, 5, lambda: f'<li>{self.sentence(15)}</li>')}</ul>",
                f"<blockquote><p>{self.words(4, 50)}</p></blockquote>",
                f"<p><a href=#>{self.words(1, 90)}</a></p>",
                f"<pre>{self.words(2, 40)}</pre>",
                f"<figure><img><figcaption>{self.words(2, 15)}</figcaption></figure>",
                f"<table>{self.repeated(1, 3, lambda: f'<tr><td>{self.words(1, 4)}<td>{self.words(1, 9)}')}</table>",
            ]
        )

    def masthead(self) -> str:
        title_template = self.draws.choice(
            [
                "<h1><a href=/>{}</a></h1>",
                "<h1>{}</h1>",
                "<div>{}</div>",
                "<a href=/>{}</a>",
                "{}",
            ]
        )
        tagline = f"<p>{self.words(2, 20)}</p>" * self.chance(0.4)
        return self.part(
            "header",
            title_template.format(self.words(1, 4))
            + tagline
            + self.maybe(0.4, self.menu),
        )

    def menu(self) -> str:
        return self.part("menu", self.links(2))

    def sidebar(self) -> str:
        widgets = self.some(
            (0.7, lambda: self.links(6)),
            (0.5, self.blurb),
            (0.3, self.advert),
            (0.2, self.teasers),
        )
        return self.part("sidebar", widgets or self.words(4, 60))

    def related(self) -> str:
        return self.part(
            "sidebar",
            f"<h3>{self.words(1, 3)}</h3>"
            + (self.maybe(0.3, self.teasers) or self.links(10)),
        )

    def teasers(self) -> str:
        tag = "article" if self.style == "semantic" else "div"
        return self.repeated(
            1,
            3,
            lambda: f"<{tag}><h3><a href=#>{self.words(2, 9)}</a></h3>{self.blurb()}</{tag}>",
        )

    def advert(self) -> str:
        text = self.words(1, 40)
        return self.part(
            "advert",
            self.draws.choice([text, text, f"<a href=#>{text}</a>", f"<p>{text}</p>"]),
        )

    def notice(self) -> str:
        text = self.draws.choice([self.blurb(), self.words(4, 50)])
        return self.part(
            "notice", text + f" <a href=#>{self.words(1, 3)}</a>" * self.chance(0.5)
        )

    def form(self) -> str:
        return f"<form{NOISE}>{self.maybe(0.4, self.blurb)}<label>{self.words(1, 8)}</label><input></form>"

    def comments(self) -> str:
        tag = self.draws.choice(
            ["div", "li", "p", "article" if self.style == "semantic" else "div"]
        )
        attrs = self.names("comment") * self.chance(0.7)
        max_words = self.draws.choice([15, 60, 200])
        template = (
            "{1}"
            if tag == "p"
            else self.draws.choice(
                ["<div><a href=#>{}</a></div><p>{}</p>", "<b>{}</b> {}", "<p>{1}</p>"]
            )
        )
        thread = self.repeated(
            1,
            7,
            lambda: f"<{tag}{attrs}{NOISE}>{template.format(self.words(1, 3), self.words(2, max_words))}</{tag}>",
        )
        if attrs and self.style != "plain" and self.chance(0.2):
            return thread
        return self.part(
            "comment",
            f"<h2>{self.words(1, 3)}</h2>" * self.chance(0.6)
            + thread
            + self.maybe(0.3, self.form),
        )

    def footer(self) -> str:
        return self.part(
            "footer",
            self.some((0.4, lambda: self.links(3)), (0.4, self.blurb))
            or self.words(2, 50),
        )

    def blurb(self) -> str:
        return f"<p>{self.words(4, 25 if self.style == 'plain' else 90)}</p>"

    def links(self, max_words: int) -> str:
        item_template, list_template = self.draws.choice(
            [
                ("<li><a href=#>{}</a></li>", "<ul>{}</ul>"),
                ("<a href=#>{}</a> | ", "{}"),
            ]
        )
        return list_template.format(
            self.repeated(2, 6, lambda: item_template.format(self.words(1, max_words)))
        )

    def part(self, kind: str, content: str) -> str:
        """Wrap `content` in a boilerplate element of the given `TOKEN_GROUPS` kind, using the page's markup style."""
        if self.style == "semantic" and kind in SEMANTIC_TAGS and self.chance(0.8):
            tag = SEMANTIC_TAGS[kind]
            attrs = self.names(kind) * self.chance(0.3)
        else:
            tag = self.draws.choice(["div", "div", "div", "section"])
            attrs = self.names(kind)
        return f"<{tag}{attrs}{NOISE}>{content}</{tag}>"

    def names(self, kind: str) -> str:
        is_descriptive = self.style != "plain" and self.chance(0.92)
        token = self.draws.choice(
            TOKEN_GROUPS[kind].split() if is_descriptive else NEUTRAL_CLASSES
        )
        prefix = self.draws.choice(["site-", "post-", "main-"]) * (
            is_descriptive and self.chance(0.2)
        )
        return f' {self.draws.choice(["class", "id"])}="{prefix}{token}"'

    def wrapped(self, content: str) -> str:
        while self.chance(0.35):
            content = f'<div class="{self.draws.choice(WRAPPER_CLASSES + NEUTRAL_CLASSES)}">{content}</div>'
        return content

    def words(self, min_words: int, max_words: int) -> str:
        num_words = round(min_words * (max_words / min_words) ** self.draws.random())
        return " ".join("x" * self.draws.randint(1, 9) for _ in range(num_words))

    def chance(self, probability: float) -> bool:
        return self.draws.random() < probability

    def maybe(self, probability: float, render) -> str:
        return render() if self.chance(probability) else ""

    def some(self, *options) -> str:
        """Render each (probability, render function) option with its given probability, in random order."""
        return "".join(
            self.maybe(*option) for option in self.draws.sample(options, len(options))
        )

    def repeated(self, min_count: int, max_count: int, render) -> str:
        return "".join(
            render() for _ in range(self.draws.randint(min_count, max_count))
        )
