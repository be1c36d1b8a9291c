"""Generate synthetic training pages for unlabelled crawls, using filler text in common site layouts.

Layouts range from semantic tags and descriptive class names to plain containers and tables, so the model
learns to use markup when it is available and to fall back on tree structure otherwise.
"""

import random
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidings.llm import workers
from tidings.llm.main_text.dom import SEMANTIC_ROLES

_FILLER = (
    "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor incididunt ut labore et "
    "dolore magna aliqua enim minim veniam quis nostrud exercitation ullamco laboris nisi aliquip ex ea"
).split()


def generate_synthetic_pages(
    spark: SparkSession, n_pages: int = 1200, seed: int = 0
) -> DataFrame:
    """Generate rows of ``html`` and the expected main ``text``, deterministically for a given seed."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = [
                generate_page(f"{seed} {page_id}")
                for page_id in batch["id"].to_pylist()
            ]
            yield pa.record_batch(list(zip(*pages)), ["html", "text"])

    return workers.map_batches(
        spark.range(n_pages), generate_batches, "html string, text string"
    )


def generate_page(seed: str) -> tuple[str, str]:
    """Generate one page and return its HTML and main text."""
    template = _SiteTemplate(random.Random(seed))
    return template.page(), "\n".join(template.lines)


class _SiteTemplate:
    """A randomised page template. Records the article's text blocks in ``lines`` as they are generated."""

    def __init__(self, rng: random.Random) -> None:
        self.dice, self.lines = rng, []
        self.tagging = rng.choice([0, 0, 0.7, 1, 1])
        self.naming = rng.choice([0, 0.5, 0.9, 1])
        self.container = rng.choice(["div"] * 6 + ["section", "td"])
        self.paragraph = rng.choice(
            ["<p>{}</p>"] * 6 + ["<p>{}", "<div>{}</div>", "{}<br><br>"]
        )

    def page(self) -> str:
        top_section = self._some(
            self._notice, self._header, self._header, self._menu, self._advert
        )
        main_column = self._article() + self._some(
            self._extras, self._teasers, self._comments, self._advert
        )
        if self._chance(0.6):
            main_column = self._box("article", main_column, "main")
        columns = self.dice.sample([main_column, self._some(self._sidebar)], 2)
        column_layout = self.dice.choice(
            [
                "{}{}",
                "{}{}",
                "<div>{}{}</div>",
                '<div class="sidebar-right">{}{}</div>',
                "<table><tr><td>{}<td>{}</table>",
            ]
        )
        body = (
            top_section
            + column_layout.format(*columns)
            + self._some(self._form, self._footer, self._footer, self._notice)
        )
        return self.dice.choice(
            ["{}"] * 5 + ["<div>{}</div>"] * 4 + ["<form>{}</form>"]
        ).format(body)

    def _article(self) -> str:
        title = (
            self._kept(self.dice.choice(["<h1>{}</h1>"] * 5 + ["<h2>{}</h2>"]), 1, 14)
            if self._chance(0.9)
            else ""
        )
        if self._chance(0.25):
            title = self._box("header", title + self._some(self._byline))
        # An article of one or two lines can only be distinguished from boilerplate by its markup.
        is_brief = self.tagging == 1 and self._chance(0.3)
        max_words = 12 if is_brief else self.dice.choice([40, 120, 400])
        body = self._kept(self.paragraph, max_words // 8, max_words)
        for _ in range(self.dice.randint(0, 2) if is_brief else self._number(2, 30)):
            body += self._inset() if self._chance(0.3) else ""
            body += self._kept(
                self.paragraph, 1 if self._chance(0.2) else max_words // 8, max_words
            )
        if self._chance(0.4):
            body = self._box("article", body, "section")
        ending = (
            self._some(self._extras, self._comments, self._teasers, self._footer)
            if self._chance(0.25)
            else ""
        )
        return self._box("article", title + body + ending, "article")

    def _inset(self) -> str:
        """Generate article content or boilerplate to insert between paragraphs."""
        builders = [
            lambda: self._kept("<h2>{}</h2>", 1, 9),
            lambda: self._kept("<div><h3>{}</h3>", 1, 9)
            + self._kept("<p>{}</p>", 8, 150, 5)
            + "</div>",
            lambda: f"<ul>{self._kept('<li>{}</li>', 1, 30, 6)}</ul>",
            lambda: self._kept(
                self.dice.choice(
                    ["<blockquote><p>{}</p></blockquote>", "<pre>{}</pre>"]
                ),
                3,
                60,
            ),
            lambda: self._kept("<figure><figcaption>{}</figcaption></figure>", 3, 20),
            lambda: f"<table>{self._times(4, lambda: '<tr>' + self._kept('<td>{}', 1, 6, 4))}</table>",
            self._advert,
            lambda: self._some(self._teasers, self._form, self._notice),
            self._callout,
        ]
        return self.dice.choice(builders)()

    def _kept(
        self, markup: str, min_words: int, max_words: int, max_blocks: int = 1
    ) -> str:
        def build_block() -> str:
            words = (
                self._words(min_words, max_words)
                + " All rights reserved." * self._chance(0.04)
            ).split()
            self.lines.append(" ".join(words))
            if self._chance(0.2 if len(words) > 3 else 0.05):
                start = self.dice.randrange(len(words))
                words[start : start + 3] = [
                    f'<a href="#">{" ".join(words[start : start + 3])}</a>'
                ]
            return markup.format(" ".join(words))

        return self._times(max_blocks, build_block)

    def _menu(self) -> str:
        return self._box("menu", self._links(2))

    def _header(self) -> str:
        title_markup = self.dice.choice(
            [
                '<h1><a href="/">{}</a></h1>',
                "<h1>{}</h1>",
                "<div>{}</div>",
                '<a href="/">{}</a>',
            ]
        )
        return self._box(
            "header",
            title_markup.format(self._words(1, 4))
            + self._some(self._remark, self._menu),
        )

    def _footer(self) -> str:
        legal = self.dice.choice(["© {}", "<p>© {}</p>", "<p>{}</p>", "{}"]).format(
            self._words(2, 50)
        )
        return self._box("footer", self._some(self._menu, self._remark) + legal)

    def _sidebar(self) -> str:
        return self._box(
            "sidebar",
            self._some(self._teasers, self._remark, self._advert, self._form)
            + self._links(6),
        )

    def _teasers(self) -> str:
        def build_teaser() -> str:
            return self._box(
                "article",
                f'<h3><a href="#">{self._words(3, 10)}</a></h3>{self._remark()}',
                "article",
            )

        items = self._times(4, build_teaser) if self._chance(0.4) else self._links(9)
        return self._box("sidebar", f"<h3>{self._words(1, 3)}</h3>{items}")

    def _callout(self) -> str:
        """Generate in-article boilerplate that differs from the content only in its markup."""
        inner_html = f"<h3>{self._words(1, 5)}</h3>" * self._chance(0.6) + self._times(
            2, self._remark
        )
        if self._chance(self.tagging):
            return f"<aside>{inner_html}</aside>"
        class_names = SEMANTIC_ROLES[
            self.dice.choice(["sidebar", "notice", "advert", "form"])
        ][1].split()
        return f'<div class="{self.dice.choice(class_names)}">{inner_html}</div>'

    def _notice(self) -> str:
        message = self._words(5, 45) + self.dice.choice(
            [" cookies", ' cookies <a href="#">ok</a>', ""]
        )
        return self._box(
            "notice",
            self.dice.choice(["{}", "<p>{}</p>"]).format(message),
            "div",
            is_named=True,
        )

    def _advert(self) -> str:
        markup = self.dice.choice(
            ["{}", "{}", "<p>{}</p>", '<a href="#">{}</a>', "<h4>Advertisement</h4>{}"]
        )
        return self._box(
            "advert",
            markup.format(self._words(2, 40)),
            "div",
            is_named="href" not in markup,
        )

    def _form(self) -> str:
        fields = f"<form>{self._some(self._remark)}<label>{self._words(1, 5)}</label><input></form>"
        return (
            self._box("form", f"<h4>Subscribe {self._words(1, 5)}</h4>{fields}", "div")
            if self._chance(0.5)
            else fields
        )

    def _byline(self) -> str:
        return self._box(
            "extras", f'by <a href="#">{self._words(2, 3)}</a> {self._words(1, 4)}', "p"
        )

    def _extras(self) -> str:
        return self._box(
            "extras", "Share this " * self._chance(0.5) + self._links(2), "div"
        )

    def _comments(self) -> str:
        comment_markup = self.dice.choice(
            [
                '<div><a href="#">{}</a></div>{}',
                "<b>{}</b>{}",
                '<h4>{}</h4>{}<a href="#">Reply</a>',
            ]
        )
        tag = self.dice.choice(["div", "article", "li"])
        role = self.dice.choice(["comments", "comments", "article"])

        def build_comment() -> str:
            body = self._times(2, lambda: f"<p>{self._words(4, 140)}</p>")
            return self._box(role, comment_markup.format(self._words(1, 3), body), tag)

        heading = (
            f"<h3>{self.dice.choice(['Comments', self._words(1, 3)])}</h3>"
            * self._chance(0.7)
        )
        return self._box(
            "comments",
            heading + self._times(9, build_comment) + self._some(self._form),
            "section",
        )

    def _remark(self) -> str:
        return f"<p>{self._words(4, 60)}</p>"

    def _links(self, max_words: int) -> str:
        list_markup, item_markup = self.dice.choice(
            [("<ul>{}</ul>", "<li>{}</li>")] * 2
            + [("{}", "{} | "), ("{}", "<p>{}</p>")]
        )
        return list_markup.format(
            self._times(
                8,
                lambda: item_markup.format(
                    f'<a href="#">{self._words(1, max_words)}</a>'
                ),
            )
        )

    def _box(
        self, role: str, inner_html: str, tag: str = "", is_named: bool = False
    ) -> str:
        """Wrap ``inner_html`` in an element, marking ``role`` by tag and class with this site's probabilities."""
        tags, class_names = (keywords.split() for keywords in SEMANTIC_ROLES[role])
        tag = (tag or tags[0]) if self._chance(self.tagging) else self.container
        if "<" not in inner_html and tag not in tags and self._chance(0.3):
            tag = "p"
        class_name = (
            self.dice.choice(class_names)
            if self._chance(max(self.naming, 0.9 * is_named))
            else "x"
        )
        element = f'<{tag} class="{class_name}">{inner_html}</{tag}>'
        return f"<table><tr>{element}</table>" if tag == "td" else element

    def _words(self, min_words: int, max_words: int) -> str:
        n_words = self._number(min_words, max_words)
        punctuation = "." * self._chance(0.8 if n_words > 9 else 0.3)
        return (
            " ".join(self.dice.choices(_FILLER, k=n_words))
            + f"{self.dice.randrange(100)}{punctuation}"
        )

    def _number(self, low: int, high: int) -> int:
        return round(low * (high / low) ** self.dice.random())

    def _chance(self, probability: float) -> bool:
        return self.dice.random() < probability

    def _some(self, *builders: Callable[[], str]) -> str:
        """Render a random subset of ``builders``, each at most once, with a 50% chance per occurrence."""
        return "".join(
            build()
            for build in dict.fromkeys(build for build in builders if self._chance(0.5))
        )

    def _times(self, max_repeats: int, build: Callable[[], str]) -> str:
        return "".join(build() for _ in range(self.dice.randint(1, max_repeats)))
