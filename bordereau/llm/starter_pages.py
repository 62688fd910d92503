"""Synthetic labelled pages in common layouts, used to bootstrap the page model when no hand-labelled pages exist.

Like real sites, the pages vary in semantic tags, class names and ids (descriptive, misleading or absent), and the
boilerplate around and inside the article. Labels are stored in `data-content` for `html_extraction.train_page_model`.
"""

import random
from html import escape

from bordereau.llm import starter_lines

# Templates that look like boilerplate but wrap the main content.
_WRAPPERS = (
    '<div class="has-sidebar"><div>{}</div></div>',
    '<div class="sidebar-layout">{}</div>',
    '<div id="menu-push"><div>{}</div></div>',
    "<form>{}</form>",
)
_ARTICLE_CLASSES = (
    "tag-cookies",
    "comments-open",
    "with-ads",
    "sponsored",
    "social",
    "search-result",
)
_PART_IDS = (
    "responses",
    "legal-history",
    "side-notes",
    "related-work",
    "informed-consent",
)
# (container, item) templates for lists of related articles.
_TEASERS = (
    ("{}", '<article class="post related">{}</article>'),
    ("{}", '<div class="promo story">{}</div>'),
    ('<div class="recommended">{}</div>', "<article>{}</article>"),
)
_UNNAMED_TEASERS = (
    ("<section>{}</section>", "<article>{}</article>"),
    ("{}", '<article class="card">{}</article>'),
)
# Templates for inline content and inline boilerplate within article text.
_INLINE_CONTENT = (
    '<span class="term">{}</span>',
    '<em id="note-4">{}</em>',
    '<a class="source" href="/source">{}</a>',
    '<mark class="search-hit">{}</mark>',
    "<unit-value>{}</unit-value>",
    '<code><span class="token comment">{}</span></code>',
)
_INLINE_BOILERPLATE = (
    '<span class="sponsored" data-content="0">{}</span>',
    '<a class="share" href="/share" data-content="0">{}</a>',
    '<span class="comment-count" data-content="0">{}</span>',
    '<span hidden data-content="0">{}</span>',
    '<label data-content="0">{} <input></label>',
    '<inline-ad data-content="0">{}</inline-ad>',
)


def generate_starter_pages(count: int = 700, seed: int = 0) -> list[str]:
    """Generate `count` labelled HTML pages, deterministically for a given `seed`."""
    rng = random.Random(seed)
    return [_PageBuilder(rng).page() for _ in range(count)]


def _is_labelled(markup: str) -> bool:
    return "data-content" in markup.partition(">")[0]


class _PageBuilder:
    def __init__(self, rng: random.Random):
        self._draw = rng
        self._style = rng.choice(["semantic", "named", "bare"])
        self._marks_article = self._style != "bare" and rng.random() < 0.7
        self._article_tag = rng.choice(["article", "article", "main"])
        self._title_tag = rng.choice(["h1", "h1", "h1", "h2", None])
        # Teasers and comments with no descriptive class or id are only distinguishable from a marked article with an h1.
        self._stands_out = self._marks_article and self._title_tag == "h1"

    def page(self) -> str:
        if self._draw.random() < 0.15:
            return self._article()
        title = f"<h1>{self._phrase()}</h1>"
        header = self._box(
            "header",
            "site-header",
            self._sometimes(0.3, title) + self._notice(0.3) + self._menu(),
        )
        footer = self._box(
            "footer", "footer", self._notice(1) + self._sometimes(0.5, self._links())
        )
        if self._draw.random() < 0.04:
            return (
                self._sometimes(0.5, header)
                + self._insert()
                + self._sometimes(0.5, footer)
            )
        main_column = (
            self._article()
            + self._sometimes(0.5, self._comments())
            + self._sometimes(0.3, self._insert())
        )
        if self._marks_article:
            main_column += self._sometimes(0.2, self._discussion()) + self._sometimes(
                0.3, self._teasers()
            )
        if self._marks_article and (self._style, self._article_tag) == (
            "semantic",
            "article",
        ):
            main_column += self._sometimes(0.5, self._unmarked_prose())
        if self._draw.random() < 0.5:
            main_column = self._box("main", "main", main_column)
        sections = [
            main_column,
            self._sometimes(0.6, self._sidebar()),
            self._sometimes(0.5, self._insert()),
        ]
        if self._marks_article:
            sections.append(self._sometimes(0.3, self._unmarked_prose()))
        self._draw.shuffle(sections)
        if self._style == "bare" and self._draw.random() < 0.3:
            sections = [
                "<table><tr>",
                *(f"<td>{section}</td>" for section in sections),
                "</tr></table>",
            ]
        body = (
            self._draw.choice([header, self._menu(), ""])
            + "".join(sections)
            + self._sometimes(0.8, footer)
        )
        wrapper = self._draw.choice(
            [
                *["{}"] * 5,
                *["<div>{}</div>"] * 2,
                "<app-shell>{}</app-shell>",
                *_WRAPPERS,
            ]
        )
        return f"<html><body>{wrapper.format(body)}</body></html>"

    def _article(self) -> str:
        headline = self._draw.choice(
            ["{}", "{}", "{}", '<a href="/self">{}</a>']
        ).format(self._phrase())
        title = (
            f"<{self._title_tag}>{headline}</{self._title_tag}>"
            if self._title_tag
            else ""
        )
        parts = [
            self._draw.choice(
                [
                    title,
                    title,
                    title,
                    title and self._box("header", "entry-header", title),
                ]
            )
        ]
        for _ in range(self._draw.choice([1, 1, 2, 4, 7])):
            parts += [
                self._paragraph(),
                self._sometimes(0.35, self._detail()),
                self._sometimes(0.15, self._insert()),
            ]
        if self._style == "bare" and self._draw.random() < 0.3:
            return "".join(
                part.replace(">", ' data-content="1">', not _is_labelled(part))
                for part in parts
            )
        if self._marks_article:
            parts[1:] = [self._unusual_body("".join(parts[1:]))]
        class_name = self._draw.choice(["post", "content", "story-body"])
        if self._marks_article and self._draw.random() < 0.3:
            classes = _ARTICLE_CLASSES + ("comment",) * self._stands_out
            tag = self._article_tag
            misleading_class = self._draw.choice(classes)
            return f'<{tag} class="{class_name} {misleading_class}" data-content="1">{"".join(parts)}</{tag}>'
        return self._box(self._article_tag, class_name, "".join(parts), label=1)

    def _unusual_body(self, body: str) -> str:
        """Usually return `body` as is, otherwise a variant identifiable as content only by its article's markup."""
        short_body = self._draw.choice(["{}", "<p>{}</p>", "<div>{}</div>"]).format(
            self._phrase()
        )
        with_sources = f"{body}<div>{self._links()}</div>"
        wrapped = f'<div class="text-widget">{body}</div>'
        return self._draw.choice(
            [*[body] * 6, short_body, self._prose(), with_sources, wrapped]
        )

    def _paragraph(self) -> str:
        inline_html = self._sometimes(0.3, f' <a href="/more">{self._phrase()}</a>.')
        for probability, templates in (
            (0.25, _INLINE_CONTENT),
            (0.15, _INLINE_BOILERPLATE),
        ):
            inline_html += self._sometimes(
                probability, " " + self._draw.choice(templates).format(self._phrase())
            )
        tag = self._draw.choice(["p", "p", "p", "div"])
        return f"<{tag}>{self._prose() if self._draw.random() < 0.85 else self._phrase()}{inline_html}</{tag}>"

    def _detail(self) -> str:
        phrase = self._phrase
        section_id = self._draw.choice(_PART_IDS)
        return self._draw.choice(
            [
                f"<h2>{phrase()}</h2>",
                f"<p>{phrase()}</p>",
                f'<p><a href="/source">{phrase()}</a></p>',
                f"<ul><li>{phrase()}</li><li>{phrase()}</li><li>{self._prose(1)}</li></ul>",
                f"<table><tr><td>{phrase()}</td><td>12</td></tr><tr><td>{phrase()}</td><td>7</td></tr></table>",
                f"<blockquote><p>{self._prose(2)}</p></blockquote>",
                f"<section><h2>{phrase()}</h2><div><p>{self._prose()}</p></div></section>",
                f"<pre>{phrase()}</pre>",
                f"<figure><img><figcaption>{phrase()}</figcaption></figure>",
                f'<p><span class="lead">{self._prose(2)}</span></p>',
                f"<rich-text><p>{self._prose(2)}</p></rich-text>",
                f'<h2 id="{section_id}">{phrase()}</h2>',
                f'<section id="{section_id}">{self._sometimes(0.7, f"<h2>{phrase()}</h2>")}<p>{self._prose()}</p></section>',
                f'<div id="{section_id}">{self._sometimes(0.5, f"<h3>{phrase()}</h3>")}<p>{self._prose()}</p></div>',
            ]
        )

    def _insert(self) -> str:
        """Generate a boilerplate block that can appear anywhere, including inside the article."""
        choices = [
            f'<form data-content="0"><p>{self._prose(1)}</p><button>{self._phrase()}</button></form>',
            f'<div hidden data-content="0"><p>{self._prose()}</p></div>',
            self._box("aside", "related", self._links(), label=0),
        ]
        if self._style != "bare":
            text = self._draw.choice(
                [self._prose(), self._paragraphs(), self._phrase(), self._notice(1)]
            )
            choices += [
                f'<div class="{name}" data-content="0">{text}</div>'
                for name in ("ad", "cookie-notice")
            ]
            choices += [
                self._box(tag, "share", text, label=0) for tag in ("aside", "footer")
            ] + [self._comments()]
            choices += [
                f'<{tag} data-content="0">{text}</{tag}>'
                for tag in ("promo-box", "user-comments")
            ]
            replies = f'<h3>{self._phrase()}</h3><div class="reply">{text}</div>'
            choices.append(
                f'<section id="responses" data-content="0">{replies}</section>'
            )
            choices += [
                f'<div id="{name}" data-content="0">{self._links()}</div>'
                for name in ("social", "related")
            ]
        return self._draw.choice(choices)

    def _unmarked_prose(self) -> str:
        """Generate prose identifiable as boilerplate only by its position outside the marked article."""
        template = self._draw.choice(
            [
                "<div>{0}</div>",
                "<p>{0}</p>",
                "<section><h2>{1}</h2><p>{0}</p></section>",
            ]
        )
        return template.format(self._prose(2), self._phrase())

    def _teasers(self) -> str:
        """Generate excerpts of other articles, with markup that resembles main content."""
        heading = self._draw.choice(["<h3>{}</h3>", '<h3><a href="/next">{}</a></h3>'])
        count = self._draw.randint(1, 3)
        container_template, item_template = self._draw.choice(
            _TEASERS + _UNNAMED_TEASERS * self._stands_out
        )
        excerpts = (
            f"{heading.format(self._phrase())}<p>{self._prose(1)}</p>"
            for _ in range(count)
        )
        return container_template.format("".join(map(item_template.format, excerpts)))

    def _discussion(self) -> str:
        """Generate boilerplate that follows the article, with an id that an article section could also use."""
        return self._draw.choice(
            [self._comments("responses"), f'<div id="legal">{self._prose(1)}</div>']
        )

    def _comments(self, section_id: str = "comments") -> str:
        comments = (
            self._box(
                "article",
                "entry",
                f'<div><a href="/user">{self._phrase()}</a></div><p>{self._prose()}</p>',
            )
            for _ in range(self._draw.randint(1, 4))
        )
        comments = self._draw.choice([comments, comments, self._paragraphs()])
        return f'<section id="{section_id}" data-content="0"><h3>{self._phrase()}</h3>{"".join(comments)}</section>'

    def _sidebar(self) -> str:
        blurb = (
            ""
            if self._style == "bare"
            else self._draw.choice(["", self._prose(), self._paragraphs()])
        )
        links = self._sometimes(
            0.5 if blurb else 1, f"<h3>{self._phrase()}</h3>{self._links()}"
        )
        return self._box("aside", "sidebar", blurb + links)

    def _menu(self) -> str:
        return self._box("nav", "menu", self._links())

    def _links(self) -> str:
        links = [
            f'<a href="/page">{self._phrase()}</a>'
            for _ in range(self._draw.randint(2, 5))
        ]
        return self._draw.choice(
            [" | ".join(links), f"<ul><li>{'</li><li>'.join(links)}</li></ul>"]
        )

    def _notice(self, probability: float) -> str:
        line = escape(self._draw.choice(starter_lines.BOILERPLATE))
        return self._sometimes(probability, self._draw.choice([line, f"<p>{line}</p>"]))

    def _box(
        self, tag: str, class_name: str, inner_html: str, label: int | None = None
    ) -> str:
        style = (
            "bare"
            if tag in ("article", "main") and not self._marks_article
            else self._style
        )
        tag = tag if style == "semantic" else "div"
        class_attr = f' class="{class_name}"' if style == "named" else ""
        label_attr = "" if label is None else f' data-content="{label}"'
        return f"<{tag}{class_attr}{label_attr}>{inner_html}</{tag}>"

    def _paragraphs(self) -> str:
        """Generate paragraphs, occasionally many, so the model learns that text length never overrides the container."""
        return "".join(
            f"<p>{self._prose()}</p>"
            for _ in range(self._draw.choice([*[1] * 8, 2, 12]))
        )

    def _prose(self, max_lines: int = 4) -> str:
        return escape(
            " ".join(
                self._draw.sample(
                    starter_lines.CONTENT, self._draw.randint(1, max_lines)
                )
            )
        )

    def _phrase(self) -> str:
        return escape(
            " ".join(
                self._draw.choice(starter_lines.CONTENT).split()[
                    : self._draw.randint(1, 7)
                ]
            )
        )

    def _sometimes(self, probability: float, markup: str) -> str:
        return markup if self._draw.random() < probability else ""
