"""Train the block classifier and use it to extract the main text of HTML pages."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from viewledger.llm.batches import map_texts
from viewledger.llm.html_text.blocks import page_blocks
from viewledger.llm.html_text.tree import Split, classify, fit_tree


def train_block_tree(
    labelled_pages: DataFrame,
    max_pages: int = 500,
    max_depth: int = 8,
    min_samples_leaf: int = 3,
) -> Split | bool:
    """Train a block classifier on each page's `html` and expected main `text` (one block per line).

    Uses a pseudorandom sample of at most `max_pages` pages. Rows with a null in either column are
    ignored. If there are no labelled blocks, the resulting tree keeps every block.
    """
    pages = labelled_pages.select("html", "text").dropna()
    samples, labels = [], []
    for html, text in pages.sort(xxhash64("html", "text")).take(max_pages):
        content_blocks = set(text.split("\n"))
        for block, features in page_blocks(html):
            samples.append(features)
            labels.append(block in content_blocks)
    return fit_tree(
        np.array(samples, float), np.array(labels, bool), max_depth, min_samples_leaf
    )


def extract_main_text(pages: DataFrame, tree: Split | bool) -> DataFrame:
    """Add a `text` column with all `html` blocks classified as content, in order, one per line.

    Character references are decoded, and whitespace and line breaks within a block collapse to a
    single space. Scripts, styles, comments and hidden elements are skipped. Null, empty and
    boilerplate-only pages produce an empty string.

    Rows are processed independently, including duplicates, with no shuffle. Empty input gives empty
    output. An existing `text` column is overwritten; all other columns are preserved.
    """

    def extract_text(html: str) -> str:
        return "\n".join(
            text for text, features in page_blocks(html) if classify(tree, features)
        )

    text_col = map_texts("html", lambda batch: map(extract_text, batch), "string")
    return pages.withColumn("text", text_col)
