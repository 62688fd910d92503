"""Heuristic bit flags derived from an element's tag and attributes. They are model features, not final labels."""

import re
from collections.abc import Iterable, Sequence
from itertools import takewhile

from bordereau.llm.html_tree import NAMING_ATTRIBUTES, Node, is_custom, is_hidden

# `FURNITURE` may be a layout wrapper named after a component it contains, e.g. `sidebar-layout`.
# `INSERT` means the name describes the element itself.
(
    CONTENT,
    ARTICLE,
    FURNITURE,
    INSERT,
    COMMENTS,
    ASIDE,
    FORM,
    HEADER,
    TITLE,
    HIDDEN,
    CODE,
) = (1 << n for n in range(11))
# Set for names that look like boilerplate but could also be the topic of an article section.
TOPIC = CODE << 1
# Any of these flags suggests a boilerplate container, whose text is separate from the main content.
BOX = FURNITURE | INSERT | COMMENTS | ASIDE | FORM

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_TAG_FLAGS = {
    "article": CONTENT | ARTICLE,
    "main": CONTENT,
    "header": HEADER,
    "h1": TITLE,
    **dict.fromkeys(["form", "label"], FORM),
    # These hold fallback text, shown only if the browser cannot render the element.
    **dict.fromkeys(["audio", "canvas", "object", "video"], HIDDEN),
    **dict.fromkeys(["code", "pre"], CODE),
    **dict.fromkeys(["nav", "aside", "footer", "menu", "dialog", "button"], ASIDE),
}
# Keywords used in class, id and role attributes, and in custom element tags.
_WORD_FLAGS = {
    **dict.fromkeys("article content entry main post story".split(), CONTENT),
    **dict.fromkeys("header masthead".split(), HEADER),
    **dict.fromkeys(
        """
        breadcrumb breadcrumbs complementary contentinfo foot footer legal login menu nav navbar navigation pager
        pagination recommended related search share sharing side sidebar social toolbar topbar widget
        """.split(),
        FURNITURE,
    ),
    **dict.fromkeys(
        """
        ad ads adsbygoogle advert adverts advertisement advertising alert banner consent cookie cookies copyright dialog
        disclaimer gdpr modal newsletter notice popup promo signup sponsor sponsored subscribe
        """.split(),
        INSERT,
    ),
    **dict.fromkeys(
        "comment commentlist comments discussion disqus replies reply respond responses".split(),
        COMMENTS,
    ),
}
# Keywords that also appear in article section headings.
_AMBIGUOUS_WORDS = frozenset(
    "consent discussion foot legal recommended related responses search side social".split()
)
# Words after a qualifier do not describe the element's role, e.g. in `post has-comments` or `category-legal`.
_QUALIFIERS = frozenset(
    "category cat tag topic format has is no not with without".split()
)
# Names ending in one of these words describe a state rather than the element's role.
_STATE_WORDS = frozenset("allowed closed disabled enabled free open".split())
# Classes that common CSS frameworks use to hide an element.
_HIDDEN_CLASSES = frozenset(
    "d-none hidden screen-reader-text sr-only visually-hidden".split()
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def get_node_flags(nodes: Sequence[Node], node_idx: int, in_code: bool) -> int:
    """Return a node's flags. Inside code, names such as `comment` are only syntax highlighting and are ignored."""
    node = nodes[node_idx]
    flags = _TAG_FLAGS.get(node.tag, 0)
    is_custom_tag = is_custom(node.tag)
    if not node.attributes and not is_custom_tag:
        return flags
    names = [
        (name, source)
        for source in NAMING_ATTRIBUTES
        for name in node.attributes.get(source, "").split()
    ]
    names += [(node.tag, "tag")] * is_custom_tag
    if (label := node.attributes.get("aria-label", "")).isalpha():
        names.append((label, "aria-label"))
    for name, source in () if in_code else names:
        words = _split_name(name)
        name_flags = _get_word_flags(words)
        if name_flags & BOX and _is_topic_name(nodes, node_idx, words, source == "id"):
            flags |= TOPIC
        elif name_flags == FURNITURE and _WORD_FLAGS.keys() >= set(words):
            flags |= INSERT
        elif name_flags:
            effective_flags = (
                0
                if words[-1] in _STATE_WORDS
                else _get_word_flags(
                    takewhile(lambda word: word not in _QUALIFIERS, words)
                )
            )
            # Within a single name, boilerplate takes precedence over content: `post-comments` is not a post.
            flags |= (
                effective_flags & ~CONTENT if effective_flags & BOX else effective_flags
            )
    return flags | HIDDEN * (
        is_hidden(node.attributes) or node.attributes.get("class") in _HIDDEN_CLASSES
    )


def get_leading_heading(nodes: Sequence[Node], node_idx: int) -> str:
    """Return the text of the heading an element starts with, or an empty string if there is none."""
    heading, *following_nodes = nodes[node_idx + 1 : node_idx + 4] or [nodes[0]]
    return (
        " ".join(node.text for node in following_nodes)
        if heading.parent == node_idx and heading.tag in HEADINGS
        else ""
    )


def _is_topic_name(
    nodes: Sequence[Node], node_idx: int, words: list[str], is_id: bool
) -> bool:
    node = nodes[node_idx]
    if not _get_word_flags(set(words) - _AMBIGUOUS_WORDS) & BOX:
        return (
            is_id or node.inline or node.tag == "section"
        ) and not _starts_with_comment_or_article(nodes, node_idx)
    # Anchor IDs are generated from heading text, so they can contain any keyword.
    matches_heading = set(words) - _WORD_FLAGS.keys() and set(words) <= set(
        _split_name(get_leading_heading(nodes, node_idx))
    )
    return is_id and (
        node.tag in HEADINGS
        or bool(matches_heading)
        and not _get_word_flags(words) & COMMENTS
    )


def _starts_with_comment_or_article(nodes: Sequence[Node], node_idx: int) -> bool:
    """Return whether an element starts with a comment or a nested article, optionally after a heading."""
    descendants = list(
        takewhile(
            lambda node: node.depth > nodes[node_idx].depth,
            nodes[node_idx + 1 : node_idx + 8],
        )
    )
    words = {
        word
        for node in descendants
        for word in _split_name(node.attributes.get("class", ""))
    }
    return any(node.tag == "article" for node in descendants) or bool(
        _get_word_flags(words - _AMBIGUOUS_WORDS) & COMMENTS
    )


def _split_name(name: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD.findall(name)]


def _get_word_flags(words: Iterable[str]) -> int:
    return sum({_WORD_FLAGS.get(word, 0) for word in words})
