"""Main text extraction from HTML: a decision tree classifies each block by its own and its neighbours' features."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from quoteloom.llm.decision_tree import Split, Tree, predict_row, fit_tree
from quoteloom.llm.frames import text_bytes
from quoteloom.llm.html_blocks import FEATURES, extract_blocks
from quoteloom.llm.html_examples import generate_example_pages
from quoteloom.llm.tasks import prepare_tasks, make_text_udf


def extract_main_text(
    pages: DataFrame, tree: Tree | None = None, html_column: str = "html"
) -> DataFrame:
    """Add a `text` column with all blocks that `tree` classifies as main text, one per line in document order.

    No shuffle is required. Character references are decoded, whitespace within a block is collapsed, and `<br>` ends
    a block. If `tree` is omitted, one is trained on the built-in examples.

    Malformed HTML is parsed on a best-effort basis. A null or empty page, or one without main text, gives an empty
    string. Extraction is deterministic, an existing `text` column is replaced, and empty input gives empty output.
    """
    prepare_tasks(pages.sparkSession)
    tree = get_built_in_tree() if tree is None else tree

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(html.as_py().decode(), tree) for html in batch),
            pa.string(),
        )

    return pages.withColumn(
        "text", make_text_udf(extract_batch, "string")(text_bytes(html_column))
    )


def get_built_in_tree() -> Tree:
    """Train a tree on the built-in examples. The set is large and randomly generated, so small leaves would overfit."""
    return _fit_on_pages(generate_example_pages(), min_leaf=8)


def fit_block_tree(
    labelled_pages: DataFrame,
    max_pages: int = 500,
    html_column: str = "html",
    text_column: str = "text",
) -> Tree:
    """Train a tree on pages labelled with their main text, one block per line. Samples up to `max_pages` by hash.

    Nulls are treated as empty strings. If there are no training blocks, the tree classifies every block as main text.
    """
    pairs = labelled_pages.select(
        text_bytes(html_column).alias("html"), text_bytes(text_column).alias("text")
    )
    sample = pairs.orderBy(xxhash64("html", "text")).take(max_pages)
    return _fit_on_pages((html.decode(), text.decode()) for html, text in sample)


def extract_page_text(html: str, tree: Tree) -> str:
    """Return the blocks of a single page that `tree` classifies as main text, one per line."""
    return "\n".join(
        text
        for text, features in zip(*extract_blocks(html))
        if predict_row(tree, features)
    )


def _fit_on_pages(pages: Iterable[tuple[str, str]], min_leaf: int = 3) -> Tree:
    """Label each block by whether it matches a line of its page's main text, and fit a tree on those labels.

    The top splits are fixed on `content_mark`, so rules learned from unmarked pages never apply to marked ones.
    """
    rows, labels = [], []
    for html, text in pages:
        main_lines = {" ".join(line.split()) for line in text.split("\n")}
        texts, features = extract_blocks(html)
        rows += features
        labels += [block in main_lines for block in texts]
    feature_matrix = np.array(rows, float).reshape(-1, len(FEATURES))
    targets = np.array(labels, int)
    mark_index = FEATURES.index("content_mark")
    masks = (feature_matrix[:, mark_index] == value for value in (-1, 0, 1))
    outside, unmarked, inside = (
        fit_tree(feature_matrix[mask], targets[mask], min_leaf=min_leaf)
        for mask in masks
    )
    return Split(mark_index, -0.5, outside, Split(mark_index, 0.5, unmarked, inside))
