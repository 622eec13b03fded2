"""Synthetic HTML pages with labelled main text, for training the extractor on more layouts than one corpus provides.

Articles are surrounded by menus, notices, ads, sidebars, forms and comments, marked up with semantic tags, descriptive
class names, neither, or misleading names. The extractor uses no lexical features, so all text is random filler.
"""

import random
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillbook.llm.html_blocks import BOILERPLATE_WORDS

# Boilerplate keywords that are just as likely to be the topic of a content section.
_BOILERPLATE_KEYWORDS = "alert banner consent cookie cookies menu navigation notice related share social sponsor widget".split()
_PARAGRAPH_TEMPLATES = [
    "<h2>%s</h2>",
    "<h3>%s</h3>",
    "<ul><li>%s</li></ul>",
    "<blockquote><p>%s</p></blockquote>",
]
_PARAGRAPH_TEMPLATES += [
    "<pre>%s</pre>",
    "<div>%s</div>",
    "<table><tr><td>%s</table>",
    "<section><p>%s</section>",
]
_PARAGRAPH_TEMPLATES += [
    "<figure><figcaption>%s</figcaption></figure>",
    "<ol><li>%s</ol>",
    *["<p>%s</p>"] * 20,
]
_AD_KEYWORDS = "ad ads advert advertisement promo sponsored"


def generate_synthetic_pages(spark: SparkSession, n_pages: int) -> DataFrame:
    """Generate ``n_pages`` deterministic pages with ``html`` and ``main_text`` columns."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [generate_synthetic_page(seed) for seed in batch["id"].to_pylist()]
            )

    return spark.range(n_pages).mapInArrow(
        generate_batches, "html string, main_text string"
    )


def generate_synthetic_page(seed: int) -> dict[str, str]:
    """Generate the ``html`` and ``main_text`` of a single page."""
    generator = _LayoutGenerator(seed)
    return {"html": generator.page(), "main_text": "\n".join(generator.lines)}


class _LayoutGenerator:
    def __init__(self, seed: int):
        self.rng = random.Random(seed)
        self.style = self.rng.choice(["tags", "tags", "classes", "classes", "bare"])
        self.lines: list[str] = []

    def page(self) -> str:
        title = self.rng.choice(["<h1>%s</h1>", "<div>%s</div>"]) % self.say(1, 4)
        header = self.some(
            self.box(
                "div",
                "cookie-notice consent banner",
                f"<p>{self.say(8, 25)}.<button>{self.say(1, 1)}</button>",
            ),
            self.box(
                "header", "header masthead", title + self.some(f"<p>{self.say(2, 8)}")
            ),
            self.box("nav", "menu navbar breadcrumb", self.links(2)),
            self.advert(),
        )
        content = self.article() + self.some(
            self.sidebar(), self.comments(), self.form()
        )
        if self.chance(0.2):
            class_name = self.rng.choice(
                [
                    "layout sidebar-right",
                    "page with-sidebar",
                    "menu-closed",
                    "content-sidebar-wrap",
                ]
            )
            content = f'<div class="{class_name}">{content}</div>'
        footer = self.some(
            f"<div><p>{self.say(3, 20)}.</p></div>",
            self.box("footer", "footer", self.say(4, 16)),
        )
        return (
            "<form>%s</form>" if self.chance(0.04) else "<html><body>%s</body></html>"
        ) % (header + content + footer)

    def article(self) -> str:
        has_semantic_markup = self.style != "bare" and self.chance(0.8)
        headline = (
            "<header><h1>%s</h1></header>"
            if has_semantic_markup and self.chance(0.15)
            else "<h1>%s</h1>"
        )
        body = [headline % self.line(2, 10)] if self.chance(0.8) else []
        for _ in range(self.rng.choice([1, 2, 3, 5, 8, 14])):
            body.append(self.section() if self.chance(0.08) else self.paragraph())
        if self.style != "bare":
            for boilerplate in (
                self.rng.choice(
                    [self.advert(), self.sidebar(), self.form(), self.appeal()]
                ),
                self.advert(),
            ):
                body.insert(self.rng.randint(1, len(body)), self.some(boilerplate))
            body.append(
                self.some(
                    self.some(
                        self.comments(), self.box("footer", "footer", self.say(2, 12))
                    )
                )
            )
        if not has_semantic_markup:
            return f"<div>{''.join(body)}</div>"
        tag = (
            self.rng.choice(["article", "article", "main"])
            if self.style == "tags"
            else "div"
        )
        class_names = [self.rng.choice(["content", "post", "post-body", "entry"])] * (
            tag == "div" or self.chance(0.4)
        )
        if self.chance(0.25):
            class_names.append(
                f"{self.rng.choice(['category', 'tag', 'has'])}-{self.rng.choice(sorted(BOILERPLATE_WORDS))}"
            )
        article_html = f'<{tag} class="{" ".join(class_names)}">{"".join(body)}</{tag}>'
        return (
            f"<main>{article_html}</main>"
            if tag != "main" and self.chance(0.3)
            else article_html
        )

    def section(self) -> str:
        section_id = f"{self.rng.choice([*_BOILERPLATE_KEYWORDS, *['related'] * 4])}-{self.rng.choice(['work', 'history', 'of-old'])}"
        if self.chance(0.25):
            return f'<h2 id="{self.rng.choice([section_id, section_id.partition("-")[0]])}">{self.line(1, 5)}</h2>'
        heading = f"<h2>{self.line(1, 5)}</h2>" if self.chance(0.8) else ""
        tag = "div" if heading and self.chance(0.2) else "section"
        return f'<{tag} id="{section_id}">{heading}{"".join(self.paragraph() for _ in range(self.rng.randint(1, 3)))}</{tag}>'

    def paragraph(self) -> str:
        first_word, _, rest = self.line(
            1, 150, "." if self.chance(0.7) else ""
        ).partition(" ")
        template = self.rng.choice(_PARAGRAPH_TEMPLATES)
        if template.startswith("<pre>"):
            first_word = f'<span class="{self.rng.choice(["comment", "token comment", "code-comment"])}">{first_word}</span>'
        elif self.chance(0.15):
            first_word = f'<a href="/">{first_word}</a>'
        elif self.chance(0.08):
            first_word += f' <span class="{self.name(_AD_KEYWORDS + " share")}">{self.say(1, 8)}</span>'
        return template % f"{first_word} {rest}"

    def advert(self) -> str:
        text = self.say(2, 20) + self.some(".")
        return self.box(
            "div",
            _AD_KEYWORDS,
            self.rng.choice([text, f"<p>{text}</p>", f'<a href="/">{text}</a>']),
        )

    def appeal(self) -> str:
        return self.box(
            "div",
            "share social newsletter subscribe notice",
            f"<p>{self.say(2, 20)}{self.some('.')}</p>",
        )

    def sidebar(self) -> str:
        inner_html = f"<h3>{self.say(1, 3)}</h3>{self.links(7)}{self.some(f'<p>{self.say(8, 30)}.</p>')}"
        return self.box("aside", "sidebar related widget", inner_html)

    def comments(self) -> str:
        templates = [
            "<article>%s</article>",
            '<div class="comment">%s</div>',
            "<div>%s</div>",
            "%s",
        ]
        template = (
            "<div>%s</div>" if self.style == "bare" else self.rng.choice(templates)
        )
        comment_blocks = (
            template
            % f"{self.some(f'<b>{self.say(1, 2)}</b>')}<p>{self.say(5, 60)}.</p>"
            for _ in range(3)
        )
        return self.box(
            "div",
            "comments comments replies",
            self.some(f"<h2>{self.say(1, 2)}</h2>", *comment_blocks),
        )

    def form(self) -> str:
        return f"<form><p>{self.say(4, 12)}.</p><label>{self.say(1, 2)}</label><input><button>Go</button></form>"

    def links(self, max_words: int) -> str:
        return (
            "<ul>"
            + "".join(f'<li><a href="/">{self.say(1, max_words)}</a>' for _ in range(4))
            + "</ul>"
        )

    def box(self, tag: str, class_names: str, inner_html: str) -> str:
        if self.style == "tags" and tag != "div":
            return f"<{tag}>{inner_html}</{tag}>"
        if self.style == "bare":
            return f"<div>{inner_html}</div>"
        class_name = self.name(class_names)
        tag = "section" if "-" not in class_name and self.chance(0.25) else "div"
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def name(self, choices: str) -> str:
        return self.rng.choice(choices.split()) + self.rng.choice(
            [*[""] * 5, "-box", "-right", "-xl"]
        )

    def line(self, min_words: int, max_words: int, suffix: str = "") -> str:
        self.lines.append(self.say(min_words, max_words) + suffix)
        return self.lines[-1]

    def say(self, min_words: int, max_words: int) -> str:
        n_words = round(min_words * (max_words / min_words) ** self.rng.random() ** 0.6)
        return " ".join(f"w{self.rng.randrange(10**4)}" for _ in range(n_words))

    def some(self, *parts: str) -> str:
        return "".join(part for part in parts if self.chance(0.6))

    def chance(self, probability: float) -> bool:
        return self.rng.random() < probability
