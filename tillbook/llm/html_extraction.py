"""Main-text extraction using shallow text features (Kohlschütter, Fankhauser and Nejdl, 2010).

Each page is split into a flat list of text blocks. A decision tree classifies each block using the
word count and link density of the block and its two neighbours, plus a few markup features needed
to distinguish long user comments from article paragraphs. Pages are processed independently, so no
shuffle is required.
"""

from collections.abc import Iterable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.decision_tree import DecisionTree, fit_tree
from tillbook.llm.documents import text_or_empty
from tillbook.llm.html_blocks import extract_text_blocks
from tillbook.llm.labelled_pages import generate_labelled_pages
from tillbook.llm.workers import map_texts

_MAX_DEPTH = 22
_MIN_LEAF_BLOCKS = 3


def extract_main_text(pages: DataFrame, tree: DecisionTree | None = None) -> DataFrame:
    """Add a ``text`` column with the main text extracted from the full page in ``html``.

    Blocks classified as content are joined with single spaces in document order. The text is empty
    if the page is null, empty or has no article. Malformed HTML is parsed on a best-effort basis.
    Duplicate rows are preserved, and empty input returns no rows.
    """
    tree = tree or default_tree()
    text = map_texts(
        text_or_empty("html"),
        lambda html: main_text(html.decode(errors="replace"), tree),
        pa.string(),
    )
    return pages.withColumn("text", text)


def main_text(html: str, tree: DecisionTree) -> str:
    """Extract the main text from a single page."""
    return " ".join(
        text for text, features in extract_text_blocks(html) if tree.predict(features)
    )


def train_tree(labelled_df: DataFrame, max_pages: int = 1_000) -> DecisionTree:
    """Fit a tree on up to ``max_pages`` rows of ``html`` and ``main_text``, sampled by hash."""
    examples = labelled_df.select("html", "main_text").dropna()
    return _fit_block_classifier(
        examples.orderBy(F.xxhash64("html", "main_text")).take(max_pages)
    )


@cache
def default_tree() -> DecisionTree:
    """Return the default classifier, trained on synthetic pages with common layouts."""
    return _fit_block_classifier(generate_labelled_pages())


def _fit_block_classifier(pages: Iterable[tuple[str, str]]) -> DecisionTree:
    """Fit a tree, labelling a block as content if its words appear contiguously in the main text."""
    feature_rows, labels = [], []
    for html, main_text in pages:
        padded_main_text = f" {' '.join(main_text.split())} "
        for text, features in extract_text_blocks(html):
            feature_rows.append(features)
            labels.append(f" {text} " in padded_main_text)
    return fit_tree(
        np.array(feature_rows, float),
        np.array(labels, bool),
        _MAX_DEPTH,
        _MIN_LEAF_BLOCKS,
    )
