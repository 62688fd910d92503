"""Extract the main text of web pages using a graphical model that mirrors each page's element tree.

Every block element, custom element, text block and named inline element is a binary content variable, linked to its
parent by a pairwise potential. Sum-product message passing gives each node a marginal probability that reflects its
context, so a short line in an article is kept, while a long line in a sidebar or an ad in the middle of a sentence
is dropped. No shuffle is needed.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, compress, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, octet_length, xxhash64

from bordereau.llm.crf import Crf
from bordereau.llm.documents import is_in_ids
from bordereau.llm.html_tree import (
    NAMING_ATTRIBUTES,
    Node,
    is_custom,
    is_hidden,
    parse,
    render_text,
)
from bordereau.llm.page_features import EDGE_KINDS, LOOSE_KINDS, build_page_forest
from bordereau.llm.tasks import apply_text_udf

# Number of pages per message-passing batch.
_PAGE_BATCH_SIZE = 256
# Elements treated as boilerplate wherever they appear in an article.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer form menu nav".split())


def sample_pages(
    pages: DataFrame, size: int = 200, max_bytes: int = 131_072
) -> list[str]:
    """Sample `size` pages by id hash and return the HTML of those with an `<article>` and at most `max_bytes`."""
    ordered = (
        pages.select("page_id")
        .dropna()
        .withColumn("lot", xxhash64("page_id"))
        .orderBy("lot", "page_id")
    )
    sampled = pages.select("page_id", "html").where(
        is_in_ids("page_id", [row.page_id for row in ordered.take(size)])
    )
    usable = sampled.where(
        (octet_length("html") <= max_bytes) & col("html").contains("<article")
    )
    return sorted(
        html for _, html in usable.groupBy("page_id").agg(F.min("html")).collect()
    )


def train_page_model(
    labelled: Iterable[str], weakly_labelled: Iterable[str] = ()
) -> Crf:
    """Fit the model to `labelled` pages (e.g. from `generate_starter_pages`) and `weakly_labelled` pages.

    In a labelled page, `data-content="1"` or `"0"` labels a node's subtree, and everything else is boilerplate. That
    attribute is never used as a feature. A weakly labelled page (e.g. from `sample_pages`) is used if its only
    `<article>` has an `<h1>`: everything outside is boilerplate, and plain text inside is content. Named elements
    inside stay unlabelled, since their labels depend on their names, which is what the model has to learn.
    """
    examples = [
        (nodes, _labels_from_attribute(nodes)) for nodes in map(parse, labelled)
    ]
    examples += [
        (nodes, labels)
        for nodes in map(parse, weakly_labelled)
        if (labels := _labels_from_tags(nodes))
    ]
    is_labelled = np.array(
        [label is not None for _, labels in examples for label in labels], bool
    )
    has_content = np.array(
        [label for example in examples for label in _subtree_has_content(*example)],
        bool,
    )
    forest = build_page_forest([nodes for nodes, _ in examples]).pruned(is_labelled)
    return Crf.fit(
        forest, has_content[is_labelled], EDGE_KINDS, ridge=0.1, loose=LOOSE_KINDS
    )


def main_text(html: Column | str, model: Crf, threshold: float = 0.5) -> Column:
    """Return the text blocks with a marginal probability of at least `threshold`, in document order, one per line.

    An inline element is kept if its conditional probability given its block also meets the threshold.
    """
    return apply_text_udf(partial(_extract, model, threshold), "text string", html)[
        "text"
    ]


def extract_main_text(
    pages: DataFrame, model: Crf, threshold: float = 0.5
) -> DataFrame:
    """Extract the main text of each row's `html`, returning `page_id`, `url`, `text` and `n_chars` (in code points).

    Null or empty HTML and pages without content produce an empty string. Pages of any size and depth are parsed in
    full. Rows are processed independently, so null and duplicate ids are preserved, and empty input gives empty
    output. Other columns are neither read nor returned.
    """
    extracted = pages.select(
        "page_id", "url", main_text("html", model, threshold).alias("text")
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def page_texts(
    markup: Iterable[str], model: Crf, threshold: float = 0.5
) -> Iterator[str]:
    """Yield the `main_text` of in-memory pages, for use inside a task or when testing a model locally."""
    for pages in batched(map(parse, markup), _PAGE_BATCH_SIZE):
        marginals = iter(model.sum_product(build_page_forest(pages)).content.tolist())
        for page in pages:
            probs = list(islice(marginals, len(page)))
            keep_mask = []
            for node, prob in zip(page, probs):
                if node.inline:
                    keep_mask.append(
                        keep_mask[node.parent]
                        and prob >= threshold * probs[node.parent]
                    )
                else:
                    keep_mask.append(prob >= threshold)
            yield render_text(compress(page, keep_mask))


def _labels_from_attribute(nodes: Sequence[Node]) -> list[bool]:
    labels = [False]
    for node in nodes[1:]:
        annotation = node.attributes.get("data-content")
        labels.append(labels[node.parent] if annotation is None else annotation == "1")
    return labels


def _labels_from_tags(nodes: Sequence[Node]) -> list[bool | None]:
    """Infer node labels from tags, using None where ambiguous. Return an empty list if there is no usable article."""
    labels: list[bool | None] = [False]
    for node in nodes[1:]:
        label = labels[node.parent]
        if label and (node.tag in _BOILERPLATE_TAGS or is_hidden(node.attributes)):
            label = False
        elif label and (
            is_custom(node.tag)
            or not node.attributes.keys().isdisjoint(NAMING_ATTRIBUTES)
        ):
            label = None
        labels.append(node.tag == "article" or label)
    n_articles = sum(node.tag == "article" for node in nodes)
    return (
        labels
        if n_articles == 1
        and any(label and node.tag == "h1" for node, label in zip(nodes, labels))
        else []
    )


def _subtree_has_content(
    nodes: Sequence[Node], labels: Sequence[bool | None]
) -> list[bool]:
    """Return whether each node or any of its descendants has text labelled as content."""
    has_content = [bool(label and node.text) for node, label in zip(nodes, labels)]
    for i in range(len(nodes) - 1, 0, -1):
        has_content[nodes[i].parent] |= has_content[i]
    return has_content


def _extract(model: Crf, threshold: float, markup: pa.Array) -> dict:
    return {"text": list(page_texts(markup.to_pylist(), model, threshold))}
