"""Extract the main text of web pages using boosted trees over DOM nodes and tree decoding.

The model predicts whether each node's subtree contains main text. Applied independently, those
predictions can keep a paragraph inside a dropped sidebar. Decoding finds the most probable
labelling in which every kept node has a kept parent and every kept element has a kept child.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import slice_by_bytes
from tillroll.llm.boosting import BoostedTrees, fit_trees
from tillroll.llm.dom import Forest
from tillroll.llm.page_layouts import generate_labelled_pages

MAX_TRAINING_PAGES = 1500
_SLICE_BYTES = 2**19


def fit_extractor(
    pages: DataFrame, *, html_column: str = "html", max_pages: int = MAX_TRAINING_PAGES
) -> BoostedTrees:
    """Train on up to `max_pages` pages, sampled by hash and labelled with `dom.LABEL_ATTRIBUTE`.

    Raises:
        ValueError: No text in the sampled pages is labelled as main text.
    """
    html = pages.select(pages[html_column].alias("html")).dropna()
    return _fit_node_classifier(
        [row.html for row in html.orderBy(F.xxhash64("html")).take(max_pages)]
    )


@cache
def layout_extractor() -> BoostedTrees:
    """Return an extractor trained on the common layouts in `page_layouts`."""
    return _fit_node_classifier(generate_labelled_pages(MAX_TRAINING_PAGES))


def _fit_node_classifier(pages: Sequence[str]) -> BoostedTrees:
    forest = Forest.parse(pages)
    if not forest.nodes["is_main"].any():
        raise ValueError("the training pages mark no main text")
    return fit_trees(forest.features(), forest.in_subtree(forest.nodes["is_main"]) > 0)


def main_text(html: Column, extractor: BoostedTrees) -> Column:
    """Extract the main text of each full page, one block per line in document order.

    Character references are decoded, and whitespace within a block is collapsed to one space.
    Malformed markup is parsed on a best-effort basis. A null or empty page, or one without main
    text, yields an empty string. Rows are processed independently, without a shuffle.
    """

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        batches = (
            pages[span].to_pylist() for span in slice_by_bytes(pages, _SLICE_BYTES)
        )
        return pa.array(
            (text for batch in batches for text in extract_texts(batch, extractor)),
            "str",
        )

    return extract(html.cast("string"))


def extract_texts(pages: Sequence[str | None], extractor: BoostedTrees) -> list[str]:
    """Apply the same extraction as `main_text` to a small in-memory batch of pages."""
    forest = Forest.parse(pages)
    is_text = forest.nodes["chars"] > 0
    mask = (
        decode(forest.nodes["parent"], is_text, extractor.log_odds(forest.features()))
        & is_text
    )
    spans = zip(forest.roots.tolist(), forest.ends[forest.roots].tolist())
    return [
        "\n".join(compress(forest.texts[start:end], mask[start:end]))
        for start, end in spans
    ]


def decode(
    parents: np.ndarray, is_text: np.ndarray, log_odds: np.ndarray
) -> np.ndarray:
    """Return the node mask that maximises total log-odds under the parent-child constraints.

    Args:
        parents: Each node's parent index. Parents precede their children; a root is its own parent.
    """
    parents = parents.tolist()
    scores = log_odds.tolist()
    best_child: list[int | None] = [None] * len(parents)
    for node, has_text in reversed(list(enumerate(is_text.tolist()))):
        if not has_text:
            # A kept element keeps all children with positive scores, or else its best-scoring one.
            child = best_child[node]
            scores[node] += -np.inf if child is None else min(scores[child], 0)
        if (parent := parents[node]) != node:
            scores[parent] += max(scores[node], 0)
            if best_child[parent] is None or scores[node] >= scores[best_child[parent]]:
                best_child[parent] = node

    mask = []
    for node, parent in enumerate(parents):
        is_candidate = scores[node] > 0 or best_child[parent] == node
        mask.append(is_candidate and (parent == node or mask[parent]))
    return np.array(mask, bool)
