"""Extract markup, context and text features from the nodes of parsed pages for the tree CRF.

Sizes are only used as smooth ratios, so no hard threshold can flip a page's result. Comments, asides and hidden text
are excluded from ancestor totals, so their volume does not affect the features of other nodes.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from bordereau.llm.arrays import lengths_to_offsets, owners
from bordereau.llm.crf import Forest
from bordereau.llm.html_tree import TEXT, Node
from bordereau.llm.page_marks import (
    ARTICLE,
    ASIDE,
    BOX,
    CODE,
    COMMENTS,
    CONTENT,
    FORM,
    FURNITURE,
    HEADER,
    HEADINGS,
    HIDDEN,
    INSERT,
    TITLE,
    TOPIC,
    get_leading_heading,
    get_node_flags,
)

# Node kinds, each with its own potentials on the edge to its parent. All other tags are kind 0.
_KINDS = [
    "",
    TEXT,
    "p pre blockquote figure figcaption",
    "h1 h2 h3 h4 h5 h6",
    "ul ol dl table",
    "li dd dt thead tbody tfoot tr td th caption",
]
_KIND_OF_TAG = {tag: kind for kind, tags in enumerate(_KINDS) for tag in tags.split()}
# Two additional kinds: inline elements, and nodes that are boilerplate containers or have no visible text.
_INLINE, _APART = LOOSE_KINDS = len(_KINDS), len(_KINDS) + 1
EDGE_KINDS = len(_KINDS) + len(LOOSE_KINDS)

# Unlike `CONTENT`, this flag is inherited through boilerplate containers. Flagged text is upweighted by this factor
# when computing a node's share of the page.
_CLAIMED, _CLAIMED_WEIGHT = TOPIC << 1, 30
_EXCLUDED_FLAGS = COMMENTS | ASIDE | HIDDEN
_SENTENCE_ENDS = (".", "!", "?", '"', "”", "。")


def build_page_forest(pages: Sequence[Sequence[Node]]) -> Forest:
    """Build a `Forest` with the nodes and features of all pages, concatenated in page order."""
    nodes = _NodeArrays(pages)
    is_inline = nodes.kinds == _INLINE
    is_empty = (nodes.kinds != _INLINE) & (nodes.chars == 0)
    # Scale up the markup features so the ridge penalty shrinks their effect less than that of the weaker text features.
    markup_features = [
        3 * feature
        for feature in (
            *_flag_features(nodes),
            *_topic_features(nodes),
            *_article_features(nodes),
        )
    ]
    shared_features = [*markup_features, nodes.links, nodes.plain / (nodes.plain + 100)]
    in_paragraph = nodes.kinds[nodes.parents] == _KIND_OF_TAG["p"]
    feature_groups = [
        (
            nodes.is_text,
            [
                *shared_features,
                in_paragraph,
                in_paragraph * nodes.links,
                nodes.depths <= 2,
                nodes.sentences > 0,
            ],
        ),
        (is_inline, [3 * (nodes.own & flag > 0) for flag in (BOX | HIDDEN, TOPIC)]),
        (
            ~nodes.is_text & ~is_inline,
            [*shared_features, nodes.share, nodes.depths == 0, nodes.titles > 0],
        ),
    ]
    edge_kinds = np.where(
        is_empty | ~is_inline & (nodes.own & (BOX | HIDDEN) > 0), _APART, nodes.kinds
    )
    feature_groups += [
        (True, [*(edge_kinds == kind for kind in range(EDGE_KINDS)), 3 * is_empty])
    ]
    features = np.fromiter(
        (mask * feature for mask, group in feature_groups for feature in group),
        (float, edge_kinds.shape),
    )
    return Forest(features.T, nodes.parents, nodes.depths, edge_kinds)


class _NodeArrays:
    """Node properties in columnar form, with one array per property.

    `box`, `topic` and `article` index the nearest ancestor-or-self with that flag, defaulting to the root.
    Counts are aggregated over each node's subtree, and `entries` counts the elements flagged as content.
    """

    def __init__(self, pages: Sequence[Sequence[Node]]):
        offsets = lengths_to_offsets([len(page) for page in pages])
        self._pages = owners(offsets)
        properties = (
            np.array(
                [row for page in pages for row in _iter_node_properties(page)], np.int64
            )
            .reshape(-1, 12)
            .T
        )
        self.parents, self.box, self.topic, self.article = (
            properties[:4] + offsets[self._pages]
        )
        (
            self.depths,
            self.kinds,
            self.own,
            self.marks,
            self.is_part,
            chars,
            link_chars,
            sentences,
        ) = properties[4:]

        weight = (chars - link_chars) * np.where(self.has(_CLAIMED), _CLAIMED_WEIGHT, 1)
        weight *= ~self.has(HEADER | TITLE) & (
            (self.own[self.box] & INSERT == 0) | self.has(CONTENT)
        )
        counts = [
            weight,
            chars,
            link_chars,
            sentences,
            *(self.own & flag > 0 for flag in (TITLE, CONTENT, ARTICLE)),
        ]
        forest = Forest(np.column_stack(counts), self.parents, self.depths, self.kinds)
        totals = _sum_subtree_features(forest, counted=self.own & _EXCLUDED_FLAGS == 0)
        (
            weight,
            self.chars,
            link_chars,
            self.sentences,
            self.titles,
            self.entries,
            self.articles,
        ) = totals.T

        self.is_text, self.plain = (
            self.kinds == _KIND_OF_TAG[TEXT],
            self.chars - link_chars,
        )
        self.links = link_chars / np.maximum(self.chars, 1)
        self.share = (
            weight
            / np.maximum(weight[offsets[self._pages]], 1)
            * ~self.has(_EXCLUDED_FLAGS)
        )
        self.wrapping = self._wrapping()[self.box] * (self.has(BOX) & ~self.has(ASIDE))
        self.unboxed = np.where(self.has(BOX), self.wrapping, 1) * ~self.has(HIDDEN)
        self.running_text = (
            self.plain
            * (self.is_text & (self.has(_CLAIMED) | ~self.has(HEADER)))
            * self.unboxed**4
        )

    def has(self, flag: int) -> np.ndarray:
        return self.marks & flag > 0

    def on_page(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` by page and return each node's page total."""
        return np.bincount(self._pages, values)[self._pages]

    def _wrapping(self) -> np.ndarray:
        """Score from 0 to 1 how likely each `BOX` container is to wrap the main text, e.g. a page-wide form.

        A high score requires most of the text to be inside the container, with almost no non-boilerplate text
        around it. Containing a title or a content flag relaxes this requirement.
        """
        text_share = self.share * (self.is_text & ~self.has(TOPIC))
        surrounding_share = np.bincount(
            self.box, text_share * self.has(BOX), len(text_share)
        )[self.box[self.parents]]
        contained_share = np.maximum(
            1 - self.on_page(text_share * ~self.has(BOX)) - surrounding_share, 0
        )
        exponent = (
            16 / np.where(self.titles > 0, 6, 1) / np.where(self.entries > 0, 6, 1)
        )
        share_score = np.where(
            self.own & COMMENTS,
            self.titles > 0,
            self.share**2 / (self.share**2 + (1 - self.share) ** 2),
        )
        has_main_content = (
            (self.titles > 0) & (self.entries > 0) & (self.own & COMMENTS == 0)
        )
        return (
            ((self.own & (FURNITURE | FORM | CONTENT) > 0) | has_main_content)
            * share_score
            * contained_share**exponent
        )


def _flag_features(nodes: _NodeArrays) -> list[np.ndarray]:
    inherited_features = [nodes.has(flag) for flag in (HEADER, TITLE, HIDDEN)] + [
        nodes.has(HEADER) & nodes.has(CONTENT)
    ]
    is_content = nodes.has(_CLAIMED)
    is_unflagged = ~nodes.has(_CLAIMED | HEADER)
    body_features = [
        is_content,
        is_content * nodes.links,
        nodes.has(ARTICLE),
        is_unflagged,
        is_unflagged * nodes.links,
    ]
    boilerplate_features = [
        1,
        *(
            nodes.own[nodes.box] & flag > 0
            for flag in (FURNITURE, INSERT, FORM, CONTENT)
        ),
        nodes.wrapping,
    ]
    return [
        *inherited_features,
        *(nodes.unboxed * feature for feature in body_features),
        *((1 - nodes.unboxed) * feature for feature in boilerplate_features),
    ]


def _topic_features(nodes: _NodeArrays) -> list[np.ndarray]:
    """Return features indicating whether a `TOPIC` element is an article section or a list of links or comments."""
    has_nested_content = (nodes.entries > 0) & (nodes.own & CONTENT == 0)
    features = [
        nodes.is_part,
        nodes.links,
        has_nested_content,
        nodes.has(_CLAIMED),
        nodes.has(ARTICLE),
    ]
    return [
        nodes.has(TOPIC),
        *(nodes.has(TOPIC) * feature[nodes.topic] for feature in features),
    ]


def _article_features(nodes: _NodeArrays) -> list[np.ndarray]:
    """Return features indicating whether a node is in a teaser article or outside the page's flagged content."""
    is_untitled = nodes.has(ARTICLE) & (nodes.titles[nodes.article] == 0)
    is_content = nodes.has(_CLAIMED) & ~nodes.has(_EXCLUDED_FLAGS)
    page_has_title = nodes.on_page(nodes.has(TITLE) & is_content) > 0
    article_share = nodes.plain[nodes.article] / np.maximum(
        nodes.on_page(nodes.running_text * is_content), 1
    )
    teaser_score = (
        is_untitled * page_has_title * (1 - np.minimum(article_share, 1) ** 2)
    )
    body_chars = (
        nodes.running_text
        * (1 - teaser_score) ** 4
        * (nodes.has(ARTICLE) | ~nodes.has(TOPIC))
    )

    def get_outside_score(flag: int, subtree_counts: np.ndarray) -> np.ndarray:
        inside_chars, outside_chars = (
            nodes.on_page(body_chars * mask)
            for mask in (nodes.has(flag), ~nodes.has(flag))
        )
        return (
            inside_chars
            / np.maximum(inside_chars + outside_chars / 16, 1)
            * (~nodes.has(flag) & (subtree_counts == 0))
        )

    return [
        teaser_score,
        get_outside_score(ARTICLE, nodes.articles),
        get_outside_score(_CLAIMED, nodes.entries),
    ]


def _iter_node_properties(nodes: Sequence[Node]) -> Iterator[tuple]:
    """Yield a tuple of properties for each node.

    The fields are the parent, nearest flagged nodes, depth, kind, own and inherited flags, section indicator and
    statistics of the node's own text.
    """
    inherited = [(0, 0, 0, 0)]
    yield (0,) * 12
    for node_idx, node in enumerate(nodes[1:], 1):
        flags, *nearest = inherited[node.parent]
        if own_flags := get_node_flags(nodes, node_idx, bool(flags & CODE)):
            # All flags are inherited, except that a boilerplate container does not inherit `CONTENT`.
            flags = (
                own_flags
                | (flags & ~CONTENT if own_flags & BOX else flags)
                | (_CLAIMED if own_flags & CONTENT else 0)
            )
            nearest = [
                node_idx if own_flags & flag else ancestor
                for flag, ancestor in zip((BOX, TOPIC, ARTICLE), nearest)
            ]
        inherited.append((flags, *nearest))
        is_section = own_flags & TOPIC and (
            node.tag in HEADINGS
            or node.tag == "section"
            or get_leading_heading(nodes, node_idx)
        )
        kind = _INLINE if node.inline else _KIND_OF_TAG.get(node.tag, 0)
        text = node.text if node.runs else ""
        text_stats = (
            len(text),
            min(node.link_chars, len(text)),
            text.endswith(_SENTENCE_ENDS),
        )
        yield node.parent, *nearest, node.depth, kind, own_flags, flags, bool(
            is_section
        ), *text_stats


def _sum_subtree_features(forest: Forest, counted: np.ndarray) -> np.ndarray:
    """Aggregate features bottom-up, adding the subtree total of each `counted` node to its parent."""
    totals = forest.features.copy()
    for nodes in reversed(forest.levels()):
        np.add.at(totals, forest.parents[nodes], totals[nodes] * counted[nodes, None])
    return totals
