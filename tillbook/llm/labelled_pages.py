"""A small synthetic training set for the default main-text extractor.

Pages are generated from typical site components in several markup styles: semantic tags, class
names, plain divs, table cells, or no wrapper at all. The extractor's features ignore vocabulary, so
article text uses one placeholder word and boilerplate uses another. Their length ranges overlap
deliberately, so the classifier cannot rely on length alone.
"""

import re
from collections.abc import Callable
from random import Random

_ARTICLE_WORD, _OTHER_WORD = "story", "other"
_MARKUP_STYLES = ("element", "class", "box", "element", "class", "box", "cell", "none")


def generate_labelled_pages(count: int = 3_200, seed: int = 0) -> list[tuple[str, str]]:
    """Generate ``count`` synthetic (HTML, main text) pairs."""
    rng = Random(seed)
    pages = [
        _SiteGenerator(rng, _MARKUP_STYLES[i % len(_MARKUP_STYLES)]).page()
        for i in range(count)
    ]
    return [(html, " ".join(re.findall(_ARTICLE_WORD, html))) for html in pages]


class _SiteGenerator:
    def __init__(self, rng: Random, markup_style: str) -> None:
        self._random, self._marking = rng, markup_style
        self._clutter = rng.uniform(0.05, 0.95)

    def page(self) -> str:
        page_top = self._some(
            self._header(), self._menu(), self._notice(), self._advert()
        )
        main_column = self._article() + self._some(
            self._advert(), self._teasers(), self._comments()
        )
        if self._chance(0.4):
            main_column = self._part("main", "main", main_column)
        columns = [main_column, self._some(self._sidebar())]
        self._random.shuffle(columns)
        content = page_top + "".join(columns) + self._some(self._form(), self._footer())
        return f"<html><body>{self._boxed(content, 0.3)}</body></html>"

    def _article(self) -> str:
        def make_text(min_words: int, max_words: int) -> str:
            return self._words(min_words, max_words, _ARTICLE_WORD)

        def make_table_row() -> str:
            return (
                f"<tr>{self._repeat(2, 3, lambda: f'<td>{make_text(1, 12)}</td>')}</tr>"
            )

        template_weights = {
            "<p>{}</p>": 12,
            "<div><p>{}</p></div>": 2,
            "<div>{}</div>": 2,
            "{}<br><br>": 1,
        }
        format_paragraph = self._random.choices(
            [*template_weights], [*template_weights.values()]
        )[0].format
        factory_weights = {
            lambda: format_paragraph(make_text(25, 250)): 10,
            lambda: format_paragraph(make_text(1, 25)): 4,
            lambda: format_paragraph(
                f"{make_text(5, 80)} <a href=/>{make_text(1, 6)}</a> {make_text(2, 50)}"
            ): 3,
            lambda: f"<h2>{make_text(1, 9)}</h2>{format_paragraph(make_text(20, 150))}": 2,
            lambda: f"<ul>{self._repeat(2, 5, lambda: f'<li>{make_text(1, 20)}</li>')}</ul>": 1,
            lambda: f"<blockquote>{make_text(5, 60)}</blockquote>": 1,
            lambda: f"<table>{self._repeat(2, 3, make_table_row)}</table>": 0.4,
            lambda: self._boxed(f"<pre>{make_text(2, 60)}</pre>", 0.6): 0.6,
            lambda: f"<p>{self._link(2, 9)}</p>": 0.5,
            lambda: f"<hr>{format_paragraph(make_text(20, 150))}": 0.3,
            self._advert: 0.5,
        }

        def make_passage() -> str:
            factories = self._random.choices(
                [*factory_weights], [*factory_weights.values()], k=self._length(1, 30)
            )
            return "".join(factory() for factory in factories)

        sections = self._repeat(2, 3, lambda: f"<section>{make_passage()}</section>")
        body = self._boxed(sections if self._chance(0.2) else make_passage(), 0.2)
        body += self._appendix() * self._chance(0.3)
        headline = f"<h1>{make_text(2, 14)}</h1>" * self._chance(0.8)
        if self._chance(0.15):
            return headline + self._part("article", "post", body)
        return self._part("article", "post", headline + body)

    def _appendix(self) -> str:
        """Generate boilerplate nested in the article element, identifiable only by its class."""
        paragraphs = self._repeat(1, 3, lambda: f"<p>{self._words(4, 200)}</p>")
        content = self._random.choice(
            [paragraphs, self._comments(), self._teasers(), self._notice()]
        )
        tag = self._random.choice(["div", "section"])
        return f'<{tag} class="related">{content}</{tag}>'

    def _header(self) -> str:
        site_name = self._random.choice(
            [self._link(1, 3), f"<h1>{self._link(1, 3)}</h1>"]
        )
        return self._part("header", "header", f"{site_name}<p>{self._words(2, 15)}</p>")

    def _menu(self) -> str:
        format_item = self._random.choice(["<li>{}</li>", "{} "]).format
        links = self._repeat(3, 6, lambda: format_item(self._link(1, 3)))
        return self._part("nav", "menu", f"<ul>{links}</ul>")

    def _notice(self) -> str:
        return self._part("dialog", "cookie-notice", self._small_print(8, 90))

    def _advert(self) -> str:
        text = self._random.choice([self._words, self._link])(3, 30)
        return self._part("aside", "ad", f"<div>{text}</div>")

    def _teasers(self) -> str:
        def make_teaser() -> str:
            return self._boxed(
                f"<h3>{self._link(3, 10)}</h3><p>{self._words(8, 40)}</p>", 0.6
            )

        return self._part("aside", "related", self._repeat(1, 3, make_teaser))

    def _sidebar(self) -> str:
        links = self._repeat(2, 4, lambda: f"<li>{self._link(2, 9)}</li>")
        about = self._some(f"<h3>{self._words(1, 4)}</h3>", self._small_print(8, 120))
        return self._part("aside", "sidebar", f"{about}<ul>{links}</ul>")

    def _comments(self) -> str:
        def make_comment() -> str:
            author = f"<div>{self._some(self._link(1, 2))} {self._words(1, 6)}</div>"
            return self._boxed(f"{self._some(author)}<p>{self._words(4, 200)}</p>", 0.9)

        heading = self._some(f"<h3>{self._words(1, 3)}</h3>")
        return self._part(
            "aside", "comments", heading + self._repeat(1, 4, make_comment)
        )

    def _form(self) -> str:
        return f"<form><label>{self._words(2, 30)}</label><input></form>"

    def _footer(self) -> str:
        return self._part("footer", "footer", self._small_print(3, 120))

    def _small_print(self, min_words: int, max_words: int) -> str:
        text = f"{self._words(min_words, max_words)} {self._some(self._link(1, 4))}"
        return f"<p>{text}</p>" if self._chance(0.5) else f"<div>{text}</div>"

    def _part(self, tag: str, class_name: str, content: str) -> str:
        """Wrap ``content`` in the site's markup style, or sometimes a plain div, as real sites do."""
        return {
            "element": f"<{tag}>{content}</{tag}>",
            "class": f'<div class="{class_name}">{content}</div>',
            "box": f"<div>{content}</div>",
            "cell": f"<table><tr><td>{content}</td></tr></table>",
            "none": f"<hr>{content}<hr>",
        }["box" if self._chance(0.15) else self._marking]

    def _boxed(self, content: str, probability: float) -> str:
        return f"<div>{content}</div>" if self._chance(probability) else content

    def _some(self, *parts: str) -> str:
        return "".join(part for part in parts if self._chance(self._clutter))

    def _repeat(
        self, min_count: int, max_count: int, factory: Callable[[], str]
    ) -> str:
        return "".join(
            factory() for _ in range(self._random.randint(min_count, max_count))
        )

    def _link(self, min_words: int, max_words: int) -> str:
        return f"<a href=/>{self._words(min_words, max_words)}</a>"

    def _words(self, min_words: int, max_words: int, word: str = _OTHER_WORD) -> str:
        return " ".join([word] * self._length(min_words, max_words))

    def _length(self, min_length: int, max_length: int) -> int:
        """Sample a length log-uniformly from the range, so shorter lengths are more likely."""
        return round(min_length * (max_length / min_length) ** self._random.random())

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
