"""Main text extraction from web pages using a conditional random field (CRF) over the DOM tree.

Each node has one of three states. *Content* is the subtree containing the main text, excluding any
boilerplate. *Frame* is the path from the root to that subtree. *Clutter* is boilerplate with no
main text, such as menus, adverts and comments. A text block is kept if its marginal probability of
being content is at least 0.5.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferryline.functions.basics import exact_col
from ferryline.llm.page_features import Forest
from ferryline.llm.page_layouts import SyntheticLayout
from ferryline.llm.page_trees import TEXT, Node, parse_page_tree
from ferryline.llm.samples import sample_by_hash, collect_within_limits
from ferryline.llm.texts import BLOCK_BYTES, map_text_blocks, sanitized_text_col
from ferryline.llm.tree_crf import TreeCrf, fit_tree_crf
from ferryline.operators.rows import create_report_df
from ferryline.sources.scratch import materialize, scratch_scope

BLOCK_SEPARATOR = "\n\n"

_FRAME, _CONTENT, _CLUTTER = range(3)
# A child's state index is never lower than its parent's.
_ALLOWED_TRANSITIONS = np.triu(np.ones((3, 3), bool))
# Source pages to sample for their words and markup labels, and synthetic pages to generate.
_LENDING_PAGES, _COMPOSED_PAGES = 100, 1500


@dataclass(frozen=True)
class PageSampleLimits:
    """Limits on the training sample: page count, bytes per page and total bytes.

    Oversized pages are excluded from training rather than truncated, and are extracted as usual.
    """

    pages: int = 1800
    page_bytes: int = 2**18
    total_bytes: int = 2**24


def train_extractor(
    labelled_pages: DataFrame,
    limits: PageSampleLimits = PageSampleLimits(),
    html_col: str = "html",
    text_col: str = "text",
) -> TreeCrf:
    """Train on pages whose main text is given in ``text_col`` as blocks separated by blank lines.

    If the sample is empty, falls back to a placeholder page with one paragraph of main text.
    """
    pages = labelled_pages.select(
        sanitized_text_col(html_col).alias("html"),
        sanitized_text_col(text_col).alias("text"),
    )
    with scratch_scope(labelled_pages.sparkSession):
        sample = collect_within_limits(
            sample_pages(pages, limits), "html", limits.pages, limits.total_bytes
        )
    rows = list(
        zip(sample["html"].to_pylist(), sample["text"].to_pylist(), strict=True)
    )
    return fit_extractor(rows or [("<p>Text.</p>", "Text.")])


def extract_main_text(
    pages: DataFrame, model: TreeCrf, html_col: str = "html", text_col: str = "text"
) -> DataFrame:
    """Add ``text_col`` with each full page's main text blocks, in order, separated by blank lines.

    Null, empty and boilerplate-only pages yield an empty string. Malformed HTML is parsed on a
    best-effort basis, with no length or depth limit. All rows and columns are preserved, except
    that an existing ``text_col`` is replaced. Empty input gives empty output. No shuffle is needed.
    """
    extract = partial(extract_main_text_batch, model)
    return pages.withColumn(
        text_col, map_text_blocks(extract, "string", html_col, BLOCK_BYTES // 2)
    )


def label_by_markup(
    pages: DataFrame, html_col: str = "html", text_col: str = "text"
) -> DataFrame:
    """Add weak labels from semantic markup as ``text_col``, dropping pages that yield no text.

    The label is the text inside ``article`` or ``main``, excluding elements marked as boilerplate.
    """
    return pages.withColumn(
        text_col, map_text_blocks(_extract_texts_by_markup, "string", html_col)
    ).filter(exact_col(text_col) != "")


def generate_training_pages(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Generate training pages with ``html`` and ``text`` columns from an unlabelled corpus.

    A small sample is labelled from its own markup, and its words are reused in synthetic layouts.
    """
    source_pages = sample_pages(
        pages.select(exact_col(html_col).alias("html")),
        PageSampleLimits(_LENDING_PAGES),
    )
    # Add a blank page so layouts are generated even if every sampled page is null or oversized.
    sample = materialize(
        source_pages.union(
            create_report_df(pages.sparkSession, [("",)], "html string")
        ).distinct()
    )
    copy_index = F.explode(
        F.sequence(F.lit(1), F.lit(-(-_COMPOSED_PAGES // sample.count())))
    )
    seeded = sample.withColumn("copy", copy_index).select(
        sanitized_text_col("html").alias("html"),
        F.xxhash64("html", "copy").alias("seed"),
    )
    synthetic_pages = seeded.mapInArrow(
        _generate_synthetic_pages, "html string, text string"
    )
    return materialize(label_by_markup(sample).unionByName(synthetic_pages))


def sample_pages(
    pages: DataFrame, limits: PageSampleLimits, html_col: str = "html"
) -> DataFrame:
    """Sample pages by hash, then drop those over the per-page size limit."""
    sample = sample_by_hash(pages, limits.pages, exact_col(html_col))
    return sample.filter(F.octet_length(exact_col(html_col)) <= limits.page_bytes)


def fit_extractor(labelled_pages: Sequence[tuple[str, str]]) -> TreeCrf:
    """Fit the tree CRF on (HTML, main text) pairs."""
    trees = [parse_page_tree(html) for html, _ in labelled_pages]
    texts = (text for _, text in labelled_pages)
    is_main = np.concatenate(
        [_main_text_leaf_mask(*pair) for pair in zip(trees, texts, strict=True)]
    )
    forest = Forest(trees)
    main_leaf_counts = forest.below(is_main)
    is_leaf = forest.is_a("text", "inset")
    has_all_content = (
        (main_leaf_counts == main_leaf_counts[forest.root])
        & (forest.depth > 0)
        & ~is_leaf
    )
    child_has_all_content = np.isin(forest.place, forest.parent[has_all_content])
    states = np.select(
        [main_leaf_counts == 0, child_has_all_content], [_CLUTTER, _FRAME], _CONTENT
    )
    # Only leaf states are observed; the model infers the boundary between frame and content.
    return fit_tree_crf(
        forest.features(),
        forest.parent,
        forest.depth,
        states,
        is_leaf,
        _ALLOWED_TRANSITIONS,
    )


def extract_main_text_batch(model: TreeCrf, pages: pa.StringArray) -> pa.StringArray:
    """Extract the main text of each page in a batch."""
    forest = Forest([parse_page_tree(html) for html in pages.to_pylist()])
    marginals = model.pair_marginals(forest.features(), forest.parent, forest.depth)
    return _join_selected_blocks(forest, marginals[:, :, _CONTENT].sum(axis=1) >= 0.5)


def _main_text_leaf_mask(tree: list[Node], main_text: str) -> np.ndarray:
    """Return a boolean node mask marking the leaves that belong to the page's main text."""
    is_main = np.zeros(len(tree), bool)
    all_offsets = range(len(tree))
    full_texts = [node.text_with(all_offsets) for node in tree]
    page_blocks = {*full_texts, *(node.text for node in tree)} - {""}
    # Match in document order so a later duplicate of a block, such as a teaser, is not labelled too.
    pending_blocks = [
        block
        for block in reversed(main_text.split(BLOCK_SEPARATOR))
        if block in page_blocks
    ]
    for index, node in enumerate(tree):
        if (
            pending_blocks
            and node.tag == TEXT
            and pending_blocks[-1] in (node.text, full_texts[index])
        ):
            is_main[[index + offset for offset, _ in node.pieces]] = (
                pending_blocks.pop() != node.text
            )
            is_main[index] = True
    return is_main


def _generate_synthetic_pages(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        synthetic_pages = [
            SyntheticLayout(
                " ".join(node.text for node in parse_page_tree(page)), seed
            ).page()
            for page, seed in zip(*batch.to_pydict().values(), strict=True)
        ]
        yield pa.record_batch(
            list(map(list, zip(*synthetic_pages, strict=True))), ["html", "text"]
        )


def _extract_texts_by_markup(pages: pa.StringArray) -> pa.StringArray:
    forest = Forest([parse_page_tree(html) for html in pages.to_pylist()])
    in_article = forest.inside(forest.is_a("article", "main"))
    return _join_selected_blocks(
        forest, in_article & ~forest.inside(forest.marked_as_clutter())
    )


def _join_selected_blocks(forest: Forest, is_selected: np.ndarray) -> pa.StringArray:
    block_mask = (is_selected & forest.is_a("text")).tolist()
    blocks = [
        node.text_with(
            {offset for offset, _ in node.pieces if is_selected[index + offset]}
        )
        for index, node in enumerate(forest.nodes)
    ]
    page_spans = (slice(*bounds) for bounds in pairwise(forest.bounds))
    return pa.array(
        [
            BLOCK_SEPARATOR.join(compress(blocks[span], block_mask[span]))
            for span in page_spans
        ]
    )
