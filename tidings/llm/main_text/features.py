"""Per-node model features: markup, text length, link density and position in the page."""

import re
from collections.abc import Sequence

import numpy as np

from tidings.llm.main_text.dom import SEMANTIC_ROLES, TAG_CATEGORIES, Node
from tidings.llm.main_text.tree_field import Forest, FeaturizedForest
from tidings.llm.workers import sizes_to_offsets

NODE_KINDS = ELEMENT, BLOCK = 0, 1

_ARTICLE_MASK = 1 << list(SEMANTIC_ROLES).index("article")
_TITLE_CATEGORY = list(TAG_CATEGORIES).index("title")

# Common phrases in the short boilerplate blocks around an article.
_BOILERPLATE_PATTERN = re.compile(
    r"©|cookie|rights reserved|advertis|sponsored|subscribe|sign (?:in|up)|log in"
    r"|share |read more|comment|reply"
)
_MAX_BOILERPLATE_CHARS = 200

# A site banner may also contain a title, but rarely has more non-link text than this.
_MAX_BANNER_CHARS = 600


def observe(pages: Sequence[Sequence[Node]]) -> FeaturizedForest:
    """Combine parsed pages into one forest and compute node features, independently for each page."""
    sizes = np.array([len(page) for page in pages])
    roots = np.repeat(sizes_to_offsets(sizes)[:-1], sizes)
    *numeric_fields, texts, n_link_chars = zip(
        *(node for page in pages for node in page)
    )
    parents, depths, categories, tag_roles, name_roles = map(np.array, numeric_fields)
    forest = Forest(parents + roots, depths)
    n_chars = np.array([len(text) for text in texts])
    is_block = n_chars > 0
    totals = forest.gathered(
        np.column_stack([n_chars, n_chars - n_link_chars, is_block])
    )
    n_nonlink = totals[:, 1]
    text_share = n_nonlink / (n_nonlink[roots] + 1)
    has_title = forest.gathered(categories == _TITLE_CATEGORY, np.logical_or)
    # Descendants should not inherit a name like "sidebar-right" from a wrapper around the title and body.
    is_large = (text_share > 0.25) | (n_nonlink > _MAX_BANNER_CHARS)
    is_wrapper = np.where(has_title[roots], has_title & is_large, text_share > 0.9)
    inherited_roles = forest.inherited(
        np.where(is_wrapper, _ARTICLE_MASK, -1) & (tag_roles | name_roles)
    )
    element_ids = np.where(is_block, forest.parents, np.arange(len(roots)))
    in_article = forest.inherited(tag_roles & _ARTICLE_MASK)
    columns = [
        np.ones(len(roots)),
        *(categories == category for category in range(len(TAG_CATEGORIES))),
        *(
            role_masks >> bit & 1
            for role_masks in (
                tag_roles[element_ids],
                name_roles | name_roles[element_ids],
                inherited_roles,
            )
            for bit in range(len(SEMANTIC_ROLES))
        ),
        inherited_roles > _ARTICLE_MASK,
        in_article,
        forest.gathered(in_article * (inherited_roles == _ARTICLE_MASK), np.maximum)[
            roots
        ]
        > in_article,
        has_title,
        is_wrapper,
        [text.endswith((".", "!", "?", "。")) for text in texts],
        [
            len(text) < _MAX_BOILERPLATE_CHARS
            and bool(_BOILERPLATE_PATTERN.search(text.lower()))
            for text in texts
        ],
        *_size_features(forest, element_ids, totals, text_share),
        *_places(
            forest,
            roots,
            categories,
            (n_chars - n_link_chars) * (inherited_roles <= _ARTICLE_MASK),
        ),
    ]
    return FeaturizedForest(
        forest, is_block.astype(int), np.array(columns, np.float32).T
    )


def _size_features(
    forest: Forest, element_ids: np.ndarray, totals: np.ndarray, text_share: np.ndarray
) -> list[np.ndarray]:
    """Compute text size, link density, page share and mean block length for each node and two ancestors."""
    n_chars, n_nonlink, n_blocks = totals.T + 1
    metrics = (
        np.log(n_nonlink) / 3 - 1.5,
        1 - n_nonlink / n_chars,
        text_share,
        np.log1p(n_nonlink / n_blocks) / 3 - 1,
    )
    parent_ids = forest.parents[element_ids]
    return [
        metric[nodes]
        for nodes in (slice(None), parent_ids, forest.parents[parent_ids])
        for metric in metrics
    ]


def _places(
    forest: Forest, roots: np.ndarray, categories: np.ndarray, prose_lengths: np.ndarray
) -> list[np.ndarray]:
    """Compute each node's position features relative to the page's title and top candidate.

    The top candidate is the element with the most prose in its children and grandchildren.
    """
    node_ids = np.arange(len(roots))
    parents = forest.parents
    in_container = (categories == 0) | (
        categories == list(TAG_CATEGORIES).index("cell")
    )
    scores = np.bincount(parents, prose_lengths * in_container * 0.9, len(roots))
    scores += np.bincount(
        parents[parents], prose_lengths * np.where(in_container, 0.6, 1), len(roots)
    )
    is_best = scores == forest.gathered(scores, np.maximum)[roots]
    candidate = forest.gathered(np.where(is_best, node_ids, len(roots)), np.minimum)[
        roots
    ]
    in_candidate = forest.inherited(node_ids == candidate)
    has_candidate = forest.gathered(node_ids == candidate, np.logical_or)
    titles = np.where(
        (categories == _TITLE_CATEGORY)
        & (prose_lengths > 0)
        & ((node_ids < candidate) | in_candidate),
        parents,
        -1,
    )
    title = forest.gathered(titles, np.maximum)[roots]
    has_title = forest.gathered(node_ids == title, np.logical_or) | (title < 0)
    common_ancestor = forest.gathered(
        np.where(has_candidate & has_title, node_ids, 0), np.maximum
    )[roots]
    return [
        in_candidate,
        has_candidate,
        forest.inherited(node_ids == parents[candidate]),
        forest.inherited(node_ids == common_ancestor),
        (node_ids < candidate) & ~has_candidate,
        (node_ids < title) & ~has_title,
        forest.inherited(node_ids == title),
    ]
