"""Train the DOM node classifier and apply it to a DataFrame of HTML pages."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourselake.llm.frames import with_computed_columns
from bourselake.llm.main_text.boosting import BoostedTrees
from bourselake.llm.main_text.dom import Page
from bourselake.llm.main_text.forest import DomForest
from bourselake.llm.main_text.layouts import made_up_page
from bourselake.llm.words import to_utf8_bytes

# Maximum number of pages in the training sample, and maximum size of each page.
SAMPLE_PAGES, SAMPLE_PAGE_BYTES = 1500, 256 << 10


def _label_main_nodes(page: Page, main_text: str) -> np.ndarray:
    """Label nodes whose own text appears in `main_text`, provided enough of their block also matches."""
    fragments = [
        (node, block, " ".join(text.split()))
        for node, block, text in page.pieces
        if text.strip()
    ]
    labels = np.zeros(len(page.tags))
    block_scores = {}
    for _, block, text in fragments:
        block_scores[block] = block_scores.get(block, 0) + (
            len(text) if text in main_text else -len(text) / 10
        )
    for node, block, text in fragments:
        labels[node] += block_scores[block] > 0 and text in main_text
    return labels


def _fit(examples: Iterable[tuple[str, str]]) -> BoostedTrees:
    pages, labels = [], []
    for html, main_text in examples:
        pages.append(Page(html))
        labels.append(_label_main_nodes(pages[-1], " ".join(main_text.split())))
    if not pages:
        raise ValueError("There are no labelled pages to learn from.")
    forest = DomForest(pages)
    return BoostedTrees.fit(
        forest.features(), forest.over_subtree(np.concatenate(labels))[0] > 0
    )


def train_extractor(
    labelled_df: DataFrame, sample_pages: int = SAMPLE_PAGES
) -> BoostedTrees:
    """Train the node classifier on a bounded sample of rows with `html` and `main_text` columns."""
    valid_df = (
        labelled_df.select("html", "main_text")
        .dropna()
        .where(F.octet_length("html") <= SAMPLE_PAGE_BYTES)
    )
    return _fit(
        valid_df.orderBy(F.xxhash64("html", "main_text")).limit(sample_pages).collect()
    )


@cache
def default_extractor() -> BoostedTrees:
    """Return a cached classifier trained on synthetic pages. The first call takes a few seconds."""
    return _fit(map(made_up_page, range(SAMPLE_PAGES)))


def predict_main_texts(html_pages: Iterable[str], model: BoostedTrees) -> list[str]:
    """Return the predicted main text of each HTML page."""
    forest = DomForest([Page(html) for html in html_pages])
    keep_masks = forest.decode(model.log_odds(forest.features()))
    return [
        "\n".join(page.blocks(keep_mask))
        for page, keep_mask in zip(forest.pages, keep_masks)
    ]


def extract_main_text(
    pages_df: DataFrame, model: BoostedTrees | None = None
) -> DataFrame:
    """Add a `text` column with the main text extracted from each row's full `html`, without a shuffle.

    The main text is the article and its title, excluding menus, headers, footers, sidebars, notices, ads, forms,
    scripts and reader comments. Character references are decoded, whitespace within a block is collapsed to one space,
    and blocks are joined with newlines in document order. Unclosed and unmatched tags are tolerated. A null or empty
    page, or one without an article, yields an empty string. Rows are processed independently, so identical pages
    produce identical text.
    """
    classifier = model or default_extractor()

    def extract_batch(batch: pa.RecordBatch) -> dict:
        return {
            "text": predict_main_texts(
                (
                    html.decode(errors="replace")
                    for html in to_utf8_bytes(batch["text"])
                ),
                classifier,
            )
        }

    return with_computed_columns(
        pages_df, {"text": F.col("html")}, extract_batch, "text string"
    )
