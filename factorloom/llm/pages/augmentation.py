"""Training data augmentation with synthetic page layouts.

Labelled pages come from a few sites, so a model trained on them alone overfits their templates.
This module samples their words into random layouts whose labels are known by construction. The
layouts include adverts and comments inside the article, articles inside misleading wrappers, and
pages with no semantic markup.
"""

import re
from collections.abc import Iterator
from html import escape
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame

from factorloom.llm.pages.blocks import (
    CONTENT_TAGS,
    CONTENT_WORDS,
    BOILERPLATE_TAGS,
    BOILERPLATE_WORDS,
    extract_text_blocks,
)
from factorloom.llm.tables import row_hash

_WORD = re.compile(r"\S{1,30}")
_PARAGRAPH_TEMPLATES = (
    "<p>{}</p>",
    "<p>{}</p>",
    "<p>{}</p>",
    "<div>{}</div>",
    "{}<br>",
)
_CONTAINER_TEMPLATES = (
    "<div>{}</div>",
    "<div>{}</div>",
    "<div>{}</div>",
    "<table><tr><td>{}</table>",
)
# Article section templates, as (section wrapper, per-block wrapper) pairs.
_ARTICLE_TEMPLATES = (
    ("{}", "<h2>{}</h2>"),
    ("{}", "<h3>{}</h3>"),
    ("{}", "<pre>{}</pre>"),
    ("{}", "<div>{}</div>"),
    ("<p>{}</p>", "{}<br>"),
    ("<ul>{}</ul>", "<li>{}</li>"),
    ("<ol>{}</ol>", "<li>{}</li>"),
    ("<section>{}</section>", "<p>{}</p>"),
    ("<blockquote>{}</blockquote>", "<p>{}</p>"),
    ("<table><tr>{}</tr></table>", "<td>{}</td>"),
)


class _SyntheticPage:
    """A random page generated from the given words, along with its main text lines."""

    def __init__(self, words: list[str], rng: Random) -> None:
        self._words, self._random = words, rng
        self._marks_content = self._chance(0.7)
        self._marks_furniture = self._random.choice((0.0, 0.6, 1.0, 1.0))
        self.lines: list[str] = []
        page = self._article()
        if self._chance(0.9):
            page = self._surroundings() + page + self._surroundings()
        is_wrapped = self._marks_content and self._chance(0.1)
        self.html = self._as_furniture(page) if is_wrapped else page

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _times(self, min_count: int, max_count: int) -> range:
        return range(self._random.randint(min_count, max_count))

    def _text(self, max_words: int, is_main: bool = False, linked: float = 0.0) -> str:
        words = self._random.choices(
            self._words, k=self._random.randint(1 + max_words // 10, max_words)
        )
        if is_main:
            # Blocks are labelled by text, so prefix main lines to keep them distinct from boilerplate.
            words[0] = f"{len(self.lines)}:{words[0]}"
            self.lines.append(" ".join(words))
        if self._chance(linked):
            return f'<a href="/">{escape(" ".join(words))}</a>'
        first_word = (
            f'<a href="/">{escape(words[0])}</a>'
            if self._chance(0.1)
            else escape(words[0])
        )
        return " ".join([first_word, *map(escape, words[1:])])

    def _marked(
        self, inner_html: str, tags: tuple[str, ...], words: tuple[str, ...]
    ) -> str:
        if self._chance(0.5):
            tag = self._random.choice(tags)
            return f"<{tag}>{inner_html}</{tag}>"
        tag = self._random.choice(("div", "div", "section"))
        return f'<{tag} class="{self._random.choice(words)}">{inner_html}</{tag}>'

    def _boxed(self, inner_html: str) -> str:
        return self._random.choice(_CONTAINER_TEMPLATES).format(inner_html)

    def _as_content(self, inner_html: str) -> str:
        return self._marked(inner_html, CONTENT_TAGS, CONTENT_WORDS)

    def _as_furniture(self, inner_html: str) -> str:
        return self._marked(inner_html, BOILERPLATE_TAGS, BOILERPLATE_WORDS)

    def _furniture(self, is_marked: bool) -> str:
        """Generate a menu, a notice or, only if marked as boilerplate, comments or teasers."""
        kind = self._random.randrange(4 if is_marked else 2)
        if kind == 0:
            items = (f"<li>{self._text(6, linked=0.9)}</li>" for _ in self._times(1, 7))
            inner_html = f"<ul>{''.join(items)}</ul>"
        elif kind == 1:
            inner_html = self._random.choice(("{}", "<p>{}</p>")).format(
                self._text(20, linked=0.3)
            )
        else:
            lengths = (self._random.choice((9, 90)) for _ in self._times(1, 4))
            posts = [f"<p>{self._text(length)}</p>" for length in lengths]
            inner_html = "".join(
                map(self._as_content, posts) if self._chance(0.3) else posts
            )
        if self._chance(0.25):
            level = self._random.randint(2, 4)
            inner_html = f"<h{level}>{self._text(4)}</h{level}>{inner_html}"
        return self._as_furniture(inner_html) if is_marked else self._boxed(inner_html)

    def _surroundings(self) -> str:
        parts = [
            self._furniture(self._chance(self._marks_furniture))
            for _ in self._times(0, 3)
        ]
        if self._chance(0.1):
            parts.append(self._as_furniture(f"<h1>{self._text(4, linked=0.5)}</h1>"))
        return "".join(parts)

    def _article(self) -> str:
        parts = []
        paragraph_template = self._random.choice(_PARAGRAPH_TEMPLATES)
        if self._chance(0.8):
            parts.append(f"<h1>{self._text(12, is_main=True)}</h1>")
        for _ in self._times(1, self._random.choice((2, 12))):
            if self._chance(0.3):
                section_template, block_template = self._random.choice(
                    _ARTICLE_TEMPLATES
                )
                blocks = [
                    self._text(12, True)
                    for _ in self._times(1, 1 if section_template == "{}" else 4)
                ]
                parts.append(
                    section_template.format("".join(map(block_template.format, blocks)))
                )
            else:
                length = self._random.choice((5, 40, 120))
                parts.append(
                    paragraph_template.format(
                        self._text(length, is_main=True, linked=0.03)
                    )
                )
            if self._chance(0.2):
                parts.append(self._furniture(is_marked=True))
        inner_html = "".join(parts)
        if self._marks_content:
            return self._as_content(inner_html)
        return self._boxed(inner_html) if self._chance(0.6) else inner_html


def in_other_layouts(
    pages: DataFrame, count: int = 1500, seed: int = 0, html_col: str = "html"
) -> DataFrame:
    """Generate about `count` labelled pages (`html`, `main_text`) from the words in `pages`."""
    layouts_per_page = -(-count // max(pages.count(), 1))

    def generate_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page in (row for batch in batches for row in batch.to_pylist()):
            if words := _WORD.findall(
                " ".join(block.text for block in extract_text_blocks(page["html"]))
            ):
                rng = Random(page["seed"])
                layouts = [_SyntheticPage(words, rng) for _ in range(layouts_per_page)]
                htmls, texts = zip(
                    *((layout.html, "\n".join(layout.lines)) for layout in layouts)
                )
                yield pa.record_batch({"html": htmls, "main_text": texts})

    seeded_pages = pages.select(html_col, row_hash(pages, seed)).toDF("html", "seed")
    return seeded_pages.mapInArrow(generate_pages, "html string, main_text string")
