"""Per-node features for the content extraction model: tag, attributes, text and page position."""

from collections.abc import Sequence
from operator import attrgetter

import numpy as np
import pyarrow as pa

from ferryline.llm.page_trees import INSET, TEXT, Node
from ferryline.llm.texts import offsets_from_sizes, hash_strings, to_buckets
from ferryline.llm.tree_crf import NodeFeatures

# Groups of tags that the model treats as equivalent; all unlisted tags share one extra kind.
_TAGS_BY_KIND = {
    "text": [TEXT],
    "inset": [INSET],
    "root": ["body"],
    "paragraph": ["p"],
    "headline": ["h1"],
    "heading": ["h2", "h3", "h4", "h5", "h6", "hgroup"],
    "list": ["ul", "ol", "dl"],
    "item": ["li", "dt", "dd"],
    "table": ["table", "thead", "tbody", "tfoot", "tr", "td", "th", "caption"],
    "quote": ["blockquote", "pre", "figure", "figcaption"],
    "article": ["article"],
    "main": ["main"],
    "section": ["section"],
    "header": ["header"],
    "clutter": ["nav", "menu", "footer", "aside", "dialog"],
    "form": ["form"],
}
_KIND_INDEX_BY_TAG = {
    tag: index for index, tags in enumerate(_TAGS_BY_KIND.values()) for tag in tags
}
_NAME_WORD_BITS = 16
_SENTENCE_TERMINATORS = tuple('.!?…。！？"”')


class Forest:
    """A batch of page trees flattened into per-node arrays, in document order."""

    def __init__(self, trees: Sequence[list[Node]]) -> None:
        self.nodes = [node for tree in trees for node in tree]
        self.bounds = offsets_from_sizes(np.array([len(tree) for tree in trees]))
        self.place = np.arange(len(self.nodes))
        self.root = np.repeat(self.bounds[:-1], np.diff(self.bounds))
        self.depth = self._column("depth")
        # A root is its own parent.
        self.parent = np.maximum(self._column("parent"), 0) + self.root
        self.end = self._column("end") + self.root
        self.chars = np.array([len(node.text) for node in self.nodes], int)
        self.link_chars = self._column("link_chars")
        self.kind = np.array(
            [
                _KIND_INDEX_BY_TAG.get(node.tag, len(_TAGS_BY_KIND))
                for node in self.nodes
            ],
            int,
        )

    def is_a(self, *kinds: str) -> np.ndarray:
        return np.isin(self.kind, [list(_TAGS_BY_KIND).index(kind) for kind in kinds])

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = offsets_from_sizes(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def inside(self, mask: np.ndarray) -> np.ndarray:
        """Return whether each node, or any of its ancestors, is selected by ``mask``."""
        end_counts = np.bincount(self.end[mask], minlength=len(mask) + 1)[:-1]
        return np.cumsum(mask - end_counts) > 0

    def marked_as_clutter(self) -> np.ndarray:
        """Flag boilerplate by tag or explicit name, except nodes likely to contain the article."""
        prose = self.below(self.chars - self.link_chars)
        has_most_prose = 2 * prose > prose[self.root]
        has_hint = self._flag("looks.content_hint")
        in_article = self.inside(self.is_a("article", "main")) | has_hint
        exempt = (self.below(self.is_a("headline", "main")) > 0) & (
            has_most_prose | in_article
        )
        is_article_header = self.is_a("header") & (
            has_hint | self.is_a("article")[self.parent]
        )
        exempt |= is_article_header & (self.below(self.is_a("heading")) > 0)
        exempt |= self.is_a("form") & (prose == prose[self.root])
        has_clutter_tag = self.is_a("header", "clutter", "form")
        marked = (has_clutter_tag | self._flag("looks.plain_hint")) & ~exempt
        # A real sidebar accompanies an article. Without one, the name only describes the layout.
        unmarked = ~self.inside(marked)
        unmarked_prose = self.below((self.chars - self.link_chars) * unmarked)[
            self.root
        ]
        num_titles = self.below(self.is_a("headline", "heading") & unmarked)[self.root]
        is_sole_content = (10 * unmarked_prose < prose) & (num_titles == 0)
        return marked & ~(
            self._flag("looks.may_name_layout")
            & ~has_clutter_tag
            & has_most_prose
            & is_sole_content
        )

    def features(self) -> NodeFeatures:
        """Return each node's dense features and hashed flags for its class, role and id words."""
        words = pa.array(
            [sorted(node.looks.words) for node in self.nodes], pa.list_(pa.string())
        )
        buckets = to_buckets(hash_strings(words.values), _NAME_WORD_BITS)
        sparse_indices = np.column_stack([words.value_parent_indices(), buckets])
        return NodeFeatures(self._measures(), sparse_indices, 2**_NAME_WORD_BITS)

    def _measures(self) -> np.ndarray:
        marked = self.marked_as_clutter()
        is_text = self.is_a("text")
        unmarked = ~self.inside(marked)
        chars = self.below(self.chars)
        num_blocks = self.below(is_text)
        link_density = _safe_ratio(self.below(self.link_chars), chars)
        prose = self.below((self.chars - self.link_chars) * unmarked)
        prose_ratio = _safe_ratio(prose, prose[self.root])

        # A partial match on a boilerplate name, like "side-effects", may still be article content.
        class_hint, id_hint = (
            self._flag(f"looks.{attr}_hint") & unmarked for attr in ("class", "id")
        )
        suspect = class_hint | id_hint
        clean_prose = self.below(
            (self.chars - self.link_chars) * (unmarked & ~self.inside(suspect))
        )
        mostly_suspect = 4 * clean_prose[self.root] < prose[self.root]
        all_prose = self.below(self.chars - self.link_chars)

        # The article body is usually the element with the most prose in single-block children.
        child_prose = self._sum_by(self.parent, prose * (num_blocks == 1)) * (
            num_blocks > 1
        )
        densest = self._best_of_page(child_prose)
        headline = self._best_of_page(
            self.is_a("headline") * unmarked * (2 - link_density)
        )
        has_headline = self.below(headline) > 0
        headlines_before = offsets_from_sizes(headline)[:-1]
        after_headline = headlines_before > headlines_before[self.root]
        # Without a headline, the first heading in the main content may be the title.
        untitled = unmarked & ~has_headline[self.root]
        has_title = self.below(
            self._best_of_page(self.is_a("heading") * untitled * (1 - link_density))
        )
        article = self._best_of_page(
            self.is_a("article") * unmarked * (has_headline + prose_ratio)
        )

        # Comments and teasers appear as multi-block siblings with the same tag and name.
        signatures = pa.array(
            [f"{node.tag} {node.looks.name}" for node in self.nodes], pa.string()
        )
        signature_ids = signatures.dictionary_encode().indices.to_numpy()
        _, sibling_group = np.unique(
            self.parent * len(signature_ids) + signature_ids, return_inverse=True
        )
        repeated = (self._sum_by(sibling_group, num_blocks > 1)[sibling_group] > 1) & (
            num_blocks > 1
        )
        ends_sentence = np.array(
            [node.text.endswith(_SENTENCE_TERMINATORS) for node in self.nodes]
        )
        block_indices = np.where(is_text, self.place, self.place[-1])
        first_block = np.minimum.accumulate(block_indices[::-1])[::-1]

        # Some frameworks wrap the whole page in a form; treat that form as a generic element.
        wraps_page = self.is_a("form") & ~marked
        kinds = np.where(wraps_page, len(_TAGS_BY_KIND), self.kind)

        columns = [
            *(kinds == kind for kind in range(len(_TAGS_BY_KIND) + 1)),
            *(marked, unmarked, _safe_ratio(all_prose, all_prose[self.root])),
            *(class_hint, id_hint, suspect & mostly_suspect, suspect * prose_ratio),
            *(marked & self.is_a("inset"), suspect & self.is_a("inset")),
            # On a page that marks its boilerplate, being unmarked is a strong signal.
            unmarked * np.minimum(self.below(marked)[self.root], 4) / 4,
            self._flag("looks.content_hint"),
            self._flag("has_control") & (self.below(wraps_page) == 0),
            np.array([bool(node.looks.name) for node in self.nodes]),
            self.below(np.array(["©" in node.text for node in self.nodes])) > 0,
            np.log1p(np.minimum(chars, 2000)) / 5,
            np.log1p(np.minimum(_safe_ratio(chars, num_blocks), 500)) / 5,
            num_blocks == 1,
            (self.chars[first_block] < 30) & (num_blocks > 1),
            _safe_ratio(self.below(ends_sentence), num_blocks),
            *(link_density, link_density > 0.5, link_density > 0.9),
            *(
                prose_ratio,
                prose_ratio > 0.5,
                prose_ratio == 1,
                (chars == chars[self.root]) & (link_density < 0.5),
            ),
            _safe_ratio(prose, prose[self.parent]),
            *(
                densest,
                densest[self.parent],
                self.below(densest) > 0,
                self.inside(densest),
            ),
            *(article, self.below(article) > 0, self.inside(article)),
            *(
                self.inside(article) & unmarked,
                self.inside(self.is_a("main")) & unmarked,
            ),
            self.inside(self._flag("looks.content_hint")) & unmarked,
            (self.below(article)[self.root] > 0) & ~self.inside(article),
            *(has_headline, has_headline[self.parent], after_headline),
            has_headline[self.root] & ~after_headline & ~has_headline,
            self._sum_by(self.parent, headline)[self.parent],
            has_title * prose_ratio,
            *(
                repeated,
                _safe_ratio(self._sum_by(self.parent, chars * repeated), chars),
            ),
            _safe_ratio(
                self._sum_by(sibling_group, chars)[sibling_group], chars[self.parent]
            ),
        ]
        return np.array(columns, np.float32).T

    def _column(self, field: str) -> np.ndarray:
        return np.fromiter(map(attrgetter(field), self.nodes), int, len(self.nodes))

    def _flag(self, field: str) -> np.ndarray:
        return self._column(field) > 0

    def _sum_by(self, groups: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(groups, values, len(groups))

    def _best_of_page(self, scores: np.ndarray) -> np.ndarray:
        """Flag the first highest-scoring node in each page, if its score is positive."""
        best_indices = np.lexsort((-scores, self.root))[self.bounds[:-1]]
        return np.isin(self.place, best_indices) & (scores > 0)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
